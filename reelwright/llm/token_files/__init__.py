"""Length-delimited binary storage for token ids: ``frames`` defines the format, ``dataset`` reads and writes it."""
