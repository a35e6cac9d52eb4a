"""Byte-level BPE token counts for every prefix of a string, computed by dynamic programming.

Dropping the last token of an encoding gives the encoding of the preceding text. A prefix's last
token is therefore the unique token that ends there and would not merge with the last token of the
preceding text, and the prefix's token count is that text's count plus one.
"""

import json
import re
from array import array
from functools import lru_cache
from itertools import compress
from operator import sub

from tokenizers.pre_tokenizers import ByteLevel

_NEVER = 2**62


class PrefixCounter:
    """Prefix token counter for a byte-level BPE ``tokenizers`` definition with no normalizer."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        require_byte_level_bpe(config)
        merges = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in config["model"]["merges"]
        ]
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), reverse=True
        )
        self._specials = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        # Map each reachable token to the (rank, left, right) of the merge that produces it.
        self._origins = dict.fromkeys(ByteLevel.alphabet(), (-1, "", ""))
        for rank, (left, right) in enumerate(merges):
            if {left, right} <= self._origins.keys() and self._stay_apart(
                left, right, rank
            ):
                self._origins[left + right] = (rank, left, right)
        self._beginnings = {
            token[:end] for token in self._origins for end in range(len(token) + 1)
        }
        self._may_follow = lru_cache(maxsize=2**17)(self._stay_apart)

    def steps(self, text: str) -> bytes:
        """Return the token count delta for each successive character, as signed bytes."""
        counts = self.counts(text)
        return array("b", map(sub, counts[1:], counts)).tobytes()

    def counts(self, text: str) -> list[int]:
        """Return a list whose element n is the token count of ``text[:n]`` encoded on its own."""
        counts, total = [], 0
        for match in self._specials.finditer(text):
            # A special token is encoded as ordinary text until the prefix contains all of it.
            counts += self._ordinary_counts(text[len(counts) : match.end() - 1], total)
            total = counts[match.start()] + 1
        return counts + self._ordinary_counts(text[len(counts) :], total)

    def _ordinary_counts(self, text: str, total: int) -> list[int]:
        counts, previous = [total], (0, total)
        for pretoken, (start, end) in self._split(text):
            pretoken_counts = self._piece_counts(pretoken, total)
            if len(pretoken) > end - start:
                is_lead_byte = (
                    byte & 0xC0 != 0x80 for byte in text[start:end].encode() + b" "
                )
                pretoken_counts = list(compress(pretoken_counts, is_lead_byte))
            counts += pretoken_counts[1:]
            # A prefix is pre-tokenized differently from the full text if it ends a whitespace run
            # whose last character belongs to this pre-token, or if it ends inside a contraction.
            if start and text[start - 1 : start + 1].isspace():
                previous_start, counts[start + 1] = previous
                for part, _ in self._split(text[previous_start : start + 1]):
                    counts[start + 1] = self._piece_counts(part, counts[start + 1])[-1]
            elif pretoken in ("'re", "'ve", "'ll"):
                counts[start + 2] = total + 2
            previous = (start, total)
            total = pretoken_counts[-1]
        return counts

    def _piece_counts(self, pretoken: str, base_count: int) -> list[int]:
        counts = [base_count]
        last_tokens = [""]
        min_start = 0
        for end in range(1, len(pretoken) + 1):
            while pretoken[min_start:end] not in self._beginnings:
                min_start += 1
            for start in range(min_start, end):
                token = pretoken[start:end]
                if token in self._origins and (
                    not start or self._may_follow(last_tokens[start], token)
                ):
                    break
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        return counts

    def _stay_apart(self, left: str, right: str, rank_limit: int = _NEVER) -> bool:
        """Return True if no merge ranked before ``rank_limit`` crosses the tokens' boundary.

        The tokens' own merges are undone in reverse order. On equal ranks, the left merge is
        treated as the earlier one.
        """
        while self._ranks.get((left, right), _NEVER) >= rank_limit:
            left_rank, _, left_suffix = self._origins[left]
            right_rank, right_prefix, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False


def require_byte_level_bpe(config: dict) -> None:
    """Raise ValueError unless the tokenizer is plain byte-level BPE, as exact counts require."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_flags = ("lstrip", "rstrip", "single_word")
    if (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(token[flag] for token in config["added_tokens"] for flag in token_flags)
    ):
        raise ValueError("prefix counts need a plain byte-level BPE tokenizer")
