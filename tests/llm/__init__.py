"""Tests for the corpus operators. TOKENIZER_DIR points to the directory of vocabulary files."""
