"""Brute-force, single-machine reference implementations of the corpus operators."""

import re
from collections import Counter
from collections.abc import Mapping
from itertools import combinations

Texts = Mapping[int, str | None]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(text: str | None, size: int = 5) -> set[tuple[str, ...]]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - size + 1, 1)) if words else []
    return {tuple(words[start : start + size]) for start in starts}


def near_duplicate_groups(texts: Texts, threshold_pct: int) -> list[tuple]:
    shingles = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    group_ids = {doc_id: doc_id for doc_id in texts}
    for left_id, right_id in combinations(texts, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            min_id, max_id = sorted((group_ids[left_id], group_ids[right_id]))
            if min_id != max_id:
                group_ids = {
                    doc_id: min_id if group_id == max_id else group_id
                    for doc_id, group_id in group_ids.items()
                }
    return [
        (doc_id, len(shingles[doc_id]), group_ids[doc_id], doc_id == group_ids[doc_id])
        for doc_id in texts
    ]


def duplicate_byte_mask(texts: Texts, size: int) -> dict[int, list[bool]]:
    """Flag each byte covered by a ``size``-byte substring that occurs more than once."""
    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        content[i : i + size]
        for content in encoded_texts.values()
        for i in range(len(content) - size + 1)
    )
    masks = {
        doc_id: [False] * len(content) for doc_id, content in encoded_texts.items()
    }
    for doc_id, content in encoded_texts.items():
        for i in range(len(content) - size + 1):
            if counts[content[i : i + size]] > 1:
                masks[doc_id][i : i + size] = [True] * size
    return masks


def duplicate_word_mask(texts: Texts, size: int) -> dict[int, list[bool]]:
    """Flag each word covered by a ``size``-word n-gram that occurred earlier in the corpus."""
    seen, masks = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        masks[doc_id] = [False] * len(words)
        for i in range(len(words) - size + 1):
            if (ngram := tuple(words[i : i + size])) in seen:
                masks[doc_id][i : i + size] = [True] * size
            seen.add(ngram)
    return masks


def mask_to_spans(mask: list[bool]) -> list[dict]:
    return [
        {"start": match.start(), "end": match.end()}
        for match in re.finditer(b"\x01+", bytes(mask))
    ]


def drop_masked(items, mask: list[bool]) -> list:
    return [item for item, is_masked in zip(items, mask, strict=True) if not is_masked]
