"""Column expressions: tokenizers, association scores, strict parsers and date/time helpers."""
