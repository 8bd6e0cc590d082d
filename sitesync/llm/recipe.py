"""Configuration for the standard training corpus, shared by the pipeline and the reports."""

from __future__ import annotations

from sitesync.llm.tokenizing import Encoding, resolve_tokenizer_path

# Weights are assigned round-robin to sources sorted by name. The mix targets 150% of all words.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
SEQUENCE_TOKENS = 2048


def word_encoding(tokenizer_dir: str | None = None, id_bytes: int = 4) -> Encoding:
    path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    return Encoding(path, end_id=0, drops_spacing=True, id_bytes=id_bytes)
