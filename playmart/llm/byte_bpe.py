"""Byte-level BPE encoding that reproduces a ``tokenizers`` tokenizer's ids with the much faster ``tiktoken``.

``tiktoken`` merges the adjacent pair whose concatenated bytes have the lowest id, whereas ``tokenizers`` follows
a merge list. The two agree on every text if the list is in id order and each token encodes to itself.
"""

import json
import re

from tiktoken import Encoding
from tokenizers import Tokenizer

ID_BYTES = 4

# The byte-level pre-tokenizer's pattern, without the lookahead that would require a backtracking regex engine.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
)
# Emulate that lookahead: split before the last character of a whitespace run, unless the run ends the text.
# Unlike Python, Unicode does not treat the four separator control characters as whitespace.
_WHITESPACE = r"[^\S\x1c-\x1f]"
_LEADING_WHITESPACE = re.compile(
    rf"({_WHITESPACE}{_WHITESPACE}*(?:\Z|(?={_WHITESPACE})))"
)

# In the vocabulary, printable bytes map to themselves and the rest to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_REMAPPED_BYTES = dict(
    enumerate(
        (value for value in range(256) if value not in _PRINTABLE_BYTES), start=0x100
    )
)


def validate_tokenizer_definition(tokenizer_json: str) -> None:
    """Raise ``ValueError`` unless the tokenizer splits its input the same way as :class:`ByteBpe`."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if (
        config.get("normalizer")
        or not is_supported
        or not all(token["special"] for token in config["added_tokens"])
    ):
        raise ValueError(
            "the tokenizer has to be byte-level, without a normalizer, a prefix space or added words"
        )


class ByteBpe:
    """Byte-level BPE encoder that emits no special tokens. Special-token strings are encoded as ordinary text."""

    def __init__(self, tokenizer_json: str):
        self._encoding = Encoding(
            "byte-level",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=_ranks(tokenizer_json),
            special_tokens={},
        )

    def encode(self, text: str) -> bytes:
        """Return the text's token ids, packed as little-endian unsigned 32-bit integers."""
        encoded_chunks = (
            self._encoding.encode_to_numpy(chunk, disallowed_special=())
            for chunk in _LEADING_WHITESPACE.split(text)
        )
        return b"".join(
            token_ids.astype("<u4", copy=False).tobytes()
            for token_ids in encoded_chunks
        )


def _ranks(tokenizer_json: str) -> dict[bytes, int]:
    """Map the bytes of each non-special token to its id."""
    config = json.loads(tokenizer_json)
    tokenize = Tokenizer.from_str(tokenizer_json).model.tokenize
    special_tokens = {token["content"] for token in config["added_tokens"]}
    vocab = {
        token: token_id
        for token, token_id in config["model"]["vocab"].items()
        if token not in special_tokens
    }
    # A merge is serialized either as a pair or as one space-separated string.
    merge_ids = [
        vocab["".join(pair).replace(" ", "")] for pair in config["model"]["merges"]
    ]
    if merge_ids != sorted(merge_ids) or any(
        len(tokenize(token)) > 1 for token in vocab
    ):
        raise ValueError(
            "the tokenizer's merges have to be in id order and lead to every token"
        )
    return {
        token.translate(_REMAPPED_BYTES).encode("latin-1"): token_id
        for token, token_id in vocab.items()
    }
