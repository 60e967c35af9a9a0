"""The byte-level vocabulary, encoded fast, and whatever the text."""

from __future__ import annotations

import base64
import os

RANKS = "byte_bpe_50k.tiktoken"
DEFINITION = "byte_bpe_50k.json"
#: How the vocabulary's byte-pair encoding splits text before it merges bytes.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
END_OF_TEXT = "<|endoftext|>"


class ByteTokens:
    """Token ids of texts by the vocabulary in ``folder``.

    The fast encoder gives up on a text with a run of about a million blanks or more. The
    slower one, which has no such limit, takes those.
    """

    def __init__(self, folder: str):
        import tiktoken

        with open(os.path.join(folder, RANKS), "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.folder = folder
        self.spelled = sorted(ranks, key=ranks.get)
        self.end_of_text = len(ranks)
        self._fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._slow = None

    def encode_plain(self, text: str) -> list[int]:
        """Ids of ``text``, in which nothing is a special token."""
        try:
            return self._fast.encode_ordinary(text)
        except BaseException as error:
            # What the encoder raises is no Exception, and its class cannot be imported.
            if type(error).__name__ != "PanicException":
                raise
        if self._slow is None:
            from tokenizers import Tokenizer

            self._slow = Tokenizer.from_file(os.path.join(self.folder, DEFINITION))
            self._slow.encode_special_tokens = True
        return self._slow.encode(text, add_special_tokens=False).ids

    def encode(self, text: str) -> list[int]:
        """Ids of ``text``, in which the end-of-text mark is one token."""
        first, *others = text.split(END_OF_TEXT)
        ids = self.encode_plain(first)
        for part in others:
            ids += [self.end_of_text, *self.encode_plain(part)]
        return ids
