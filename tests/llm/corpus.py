"""Small test corpora. All text is synthetic."""

import random

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  Words",
    "no\u00a0break\u2003em\u3000wide\x1csep \u00a0 \u0085x  \u2028y \x00",
    "ÀÉÎ straße ΟΔΟΣ İi e\u0301 \u0301 中文 🎬\n\nIt's we'LL 1234 ½ !?\r\n\n  end.  ",
    "a<|endoftext|> b <|startoftext|><|endoftext|>\n<|ENDOFTEXT|>",
    "a" * 301 + " " + "ab" * 200 + " " + "!" * 77 + " " * 40 + "\n" * 9,
    "la " * 3000,
    "x #*$%&|<>\nx #*$%&|<>\n\n\n \n \nx #*$%&|<>\r",
]
# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = [
    "record",
    "key",
    "score",
    "size",
    "features",
    "spans",
    "cut",
    "text_key",
    "count",
    "_salt",
    "a.b",
]


def generate_text(seed: object, length: int, vocabulary: int = 3000) -> str:
    """Generate `length` synthetic words from `seed`, grouped into sentences with periodic line breaks."""
    rng, words = random.Random(str(seed)), []
    for position in range(length):
        word_id = int(vocabulary * rng.random() ** 2)
        word = "".join(
            ["ka", "lo", "mi", "ne", "su", "ter", "an", "vo"][int(digit)]
            for digit in f"{word_id:o}"
        )
        separator = (
            ".\n" if position % 36 == 35 else ". " if position % 12 == 11 else " "
        )
        words.append((word.title() if position % 12 == 0 else word) + separator)
    return "".join(words).rstrip()


def build_edge_case_documents() -> list[tuple]:
    """Build (doc_id, text) rows covering edge-case text, very long text, duplicate rows, duplicate IDs and null IDs."""
    duplicate_text = generate_text("repeated", 70)
    return [
        *enumerate(EDGE_CASE_TEXTS, -3),
        (2**63 - 1, generate_text("long", 60_000)),
        *[(20, duplicate_text)] * 2,
        (21, duplicate_text),
        (21, generate_text("other", 70)),
        (None, duplicate_text),
        (None, generate_text("nameless", 70)),
    ]
