"""Encoders for public byte-level vocabularies, built from their files."""

from __future__ import annotations

import base64
import json
from collections.abc import Callable

import tiktoken

#: How byte-level vocabularies split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary written as JSON.

    Bytes that print as Latin-1 stand for themselves, the others for the letters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank of each token in a file with a base64 token and a rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def encoding_of_ranks(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


def largest_id(path: str) -> int:
    """The largest id of a vocabulary written as JSON."""
    with open(path, encoding="utf-8") as file:
        known = json.load(file)
    return max([*known["model"]["vocab"].values(), *[x["id"] for x in known.get("added_tokens", [])]])


def encoder_of_json(path: str) -> Callable[[str], list[int]]:
    """The function from a text to the ids that the ``tokenizers`` library gives for this file.

    A byte-level file whose merges are in the order of their ids is read into ``tiktoken``,
    which is several times faster; any other file is left to ``tokenizers``.
    """
    with open(path, encoding="utf-8") as file:
        known = json.load(file)
    vocabulary, merges, letters = known["model"]["vocab"], known["model"].get("merges", []), byte_letters()
    split = known.get("pre_tokenizer") or {}
    special = {x["content"]: x["id"] for x in known.get("added_tokens", [])}
    joined = [m.replace(" ", "") if isinstance(m, str) else "".join(m) for m in merges]
    if (
        split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and split.get("use_regex", True)
        and known.get("normalizer") is None and [vocabulary.get(m) for m in joined] == list(range(256, 256 + len(joined)))
    ):
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        encoding = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        return lambda text: encoding.encode(text, allowed_special="all")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
