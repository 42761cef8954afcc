"""Domain constants shared by the catalogue, the logs and the served documents."""

# Content types: zongyi is variety, jilu is documentary.
LONG_FORM_TYPES = ("movie", "tv", "zongyi", "comic", "kids", "jilu")
SHORT_FORM_TYPES = ("hot", "game", "sports", "mv")

IS_LONG_FORM = f"content_type IN {LONG_FORM_TYPES}"
IS_MOVIE = "content_type = 'movie'"

# A title is eligible if its licence risk plus the region's risk level does not exceed this limit.
RISK_LIMIT = 2
RISK_TIERS = (0, 1, 2)

EMBEDDING_SIZE = 128
