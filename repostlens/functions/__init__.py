"""Column-level building blocks: id parsing and text tokenisation."""

from repostlens.functions.ids import edge_fields, is_edge_line, is_id_line, parse_id
from repostlens.functions.text import STOP_WORDS, remove_stop_words, terms, tokenize

__all__ = ["edge_fields", "is_edge_line", "is_id_line", "parse_id", "STOP_WORDS", "remove_stop_words", "terms", "tokenize"]
