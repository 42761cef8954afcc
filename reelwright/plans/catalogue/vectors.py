"""Title embeddings from the text lines that an outside tool writes."""

from pyspark.sql import DataFrame

from reelwright.domain import EMBEDDING_SIZE
from reelwright.operators.ranking import first_per_key
from reelwright.plans.catalogue.titles import with_title_id

# A cast alone would also accept NaN, hexadecimal numbers and suffixes such as 1f.
_DECIMAL_PATTERN = r" *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+"


def parse_vector_lines(lines: DataFrame, size: int = EMBEDDING_SIZE) -> DataFrame:
    """Add ``sid``, the first field, ``vector``, the last ``size``, and the ``fault`` of a bad line."""
    numbers = f"substring_index(line, ',', -{size})"
    # As a one-row generator the parse runs once; a plain expression would be copied into later filters.
    parsed = lines.selectExpr(
        "*",
        "substring_index(line, ',', 1) AS sid",
        f"{numbers} = line AS short",
        rf"""explode(array(if(concat({numbers}, ',') RLIKE r'^(?:{_DECIMAL_PATTERN},)++\z',
            try_cast(split({numbers}, ',') AS array<double>), NULL))) AS vector""",
    )
    fault = """CASE WHEN short THEN 'too few fields' WHEN sid = '' THEN 'no sid'
        WHEN vector IS NULL OR exists(vector, x -> abs(x) = double('Infinity')) THEN 'not a finite number' END"""
    return parsed.selectExpr(*lines.columns, "sid", "vector", f"{fault} AS fault")


def get_invalid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter("fault IS NOT NULL").select("content_type", "line", "fault")


def title_vectors(
    parsed: DataFrame, current: DataFrame, titles: DataFrame
) -> DataFrame:
    """One vector per offered title, from a file of its own type; of several lines the smallest wins."""
    good = with_title_id(parsed.filter("fault IS NULL"), current)
    offered = good.join(titles, ["title_id", "content_type"], "left_semi")
    return first_per_key(offered, ["title_id"], ["line"]).select(
        "title_id", "content_type", "vector"
    )
