"""Synthetic text fragments that produce tokenizer edge cases when concatenated."""

import random

FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\x85",
        "\x1c",
    ),
    *(
        "'",
        "'s",
        "'re",
        "'ve",
        "'ll",
        "'r",
        "l",
        "e",
        ".",
        "...",
        "-",
        "=" * 20,
        "12",
        "3456",
    ),
    *("the", "The", "international", "ization", "aaaaaaaaa", "ΟΔΟΣ", "İ"),
    *("é", "e\u0301", "\u0301", "à", "中文", "🙂", "\x00"),
    *("<|endoftext|>", "<|startoftext|>", "<|endof", "|>"),
]


def generate_random_texts(count):
    rng = random.Random(count)
    return [
        (n, "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 20)))) for n in range(count)
    ]
