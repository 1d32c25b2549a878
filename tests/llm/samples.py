"""Synthetic text and vector data for tests."""

from __future__ import annotations

import random

import numpy as np

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "?!... 123",
    "a",
    "Ça, ÉTÉ. straße,, Þorn... ÿ×ÿ dog's e.g.",
    "It's  they'll\u00a0x\u2003y \x1c\x00 z  \n\n end  ",
    "İSTANBUL Straße ΟΔΟΣ e\u0301 \u0301x 漢字かな 🙂👍🏽 \ufeff ٣٤",
    "<|endoftext|> and<|startoftext|>x <|ENDOFTEXT|>",
]


def words(
    count: int, seed: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def generate_text(
    count: int, seed: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    return " ".join(words(count, seed, alphabet))


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in ``text``."""
    tokens = text.split()
    indices = random.Random(seed).sample(range(len(tokens)), num_replacements)
    for index, word in zip(indices, words(num_replacements, seed + 10**6), strict=True):
        tokens[index] = word
    return " ".join(tokens)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Randomly rotate each unit vector to the given cosine similarity with the original."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def find_connected_components(adjacency: np.ndarray) -> list[int]:
    """Label each node with its component's lowest index, given a symmetric adjacency matrix."""
    labels = [-1] * len(adjacency)
    for root in range(len(adjacency)):
        stack = [root]
        while stack:
            if labels[node := stack.pop()] < 0:
                labels[node] = root
                stack += np.flatnonzero(adjacency[node]).tolist()
    return labels
