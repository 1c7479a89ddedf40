"""Token ids of whole texts from a tokenizer file."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import cache, lru_cache

import numpy as np

#: Split pattern of byte-level BPE vocabularies that set ``use_regex``.
_PIECES = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def file_bytes(path: str) -> bytes:
    """The bytes of a file of the machine the job starts on, for its tasks."""
    with open(path, "rb") as f:
        return f.read()


def _byte_ranks(content: dict) -> dict[bytes, int] | None:
    """Merge ranks by byte string if the file is plain byte-level BPE, else None.

    Such files spell bytes as printable characters: those that print stand for
    themselves, the others follow from U+0100 on.
    """
    model, split = content["model"], content.get("pre_tokenizer") or {}
    plain = (
        model.get("type") == "BPE"
        and split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space")
        and not content.get("normalizer")
        and not any(model.get(x) for x in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in content["added_tokens"])
    )
    if not plain:
        return None
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    added = {t["content"] for t in content["added_tokens"]}
    vocabulary = model["vocab"]
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):  # ids must follow the order of the merges
        return None
    return {bytes(byte[c] for c in word): i for word, i in vocabulary.items() if word not in added}


def encoder(content: bytes) -> Callable[[str], np.ndarray]:
    """Ids of a text as the ``tokenizers`` library gives them for this JSON file.

    No special tokens are added; their strings inside a text get their ids.
    Plain byte-level BPE runs on ``tiktoken``, which gives the same ids several
    times faster; the few texts its pattern engine refuses (a million blanks in
    a row) and all other files use ``tokenizers`` itself, which is built when the
    first such text comes.  Each task builds an encoder of its own (a fifth of a
    second), so that no idle worker holds one.
    """
    import tiktoken

    @cache
    def exact():
        from tokenizers import Tokenizer

        built = Tokenizer.from_str(content.decode())
        built.no_truncation()
        built.no_padding()
        return built

    def slow(text: str) -> np.ndarray:
        return np.array(exact().encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    parsed = json.loads(content)
    ranks = _byte_ranks(parsed)
    if ranks is None:
        return slow
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    fast = tiktoken.Encoding("file", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return slow(text)

    return encode


@lru_cache(maxsize=2)
def piece_counter(model: bytes) -> Callable[[list[str]], list[int]]:
    """Token counts of texts by a sentencepiece model, without begin or end tokens."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)

    def count(texts: list[str]) -> list[int]:
        # One text at a time: the ids of long texts never pile up.
        return [len(pieces.encode(text)) for text in texts]

    return count
