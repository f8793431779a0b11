"""Synthetic PII and hard negatives, inserted into real sentences to train the span model.

Corpora have no span labels, and the base patterns label only one format of each kind, so these
templates supply the other formats. In a template, ``#`` is a digit, ``N`` a nonzero digit, ``B`` a
number up to 255, ``G`` a number above 255, ``W`` a word, ``H`` a hexadecimal digit, ``L`` the Luhn
check digit for the preceding digits and ``X`` an invalid check digit.
"""

import random
import string

from linkloom.llm.semi_crf import Span, luhn_sum

CARD_FORMATS = (
    "N##############L",
    "N#############L",
    "N### #### #### ###L",
    "N###-####-####-###L",
    "N###.####.####.###L",
    "N### ###### ####L",
)
FORMATS = {
    "email": (
        "W@W.com",
        "W.W@W.W.org",
        "W.##@W#.W.com",
        "W_W#@W-W.net",
        "W [at] W [dot] com",
        "W.W(at)W.org",
    ),
    "ip": ("B.B.B.B",),
    "card": CARD_FORMATS,
    "phone": (
        "+N (###) ###-####",
        "+N# ## #### ####",
        "+N##########",
        "(N##) ###-####",
        "N##-###-####",
        "N##.###.####",
        "1-N##-###-####",
        "0N# #### ####",
    ),
    "ssn": ("N##-##-####",),
}
HARD_NEGATIVE_FORMATS = (
    *(template.replace("L", "X") for template in CARD_FORMATS),
    *("N", "N#", "N##", "N###", "N####", "N#######", "N#########", "N############"),
    *(
        "N.#",
        "N.#.#",
        "vN.##.#",
        "N#.##%",
        "$N,###.##",
        "N,###,###",
        "N# N# N## N#",
        "N##-N##",
    ),
    *(
        "20##-0N-1#",
        "1#/0N/20##",
        "1#.0N.20##",
        "1#:3#:0#",
        "(19##)",
        "19##-20##",
        "[N#]",
    ),
    *(
        "G.B.B.B",
        "B.B.G.B",
        "B.B.B.B.B",
        "978-#-###-#####-#",
        "N###-###-####-##",
        "W-N###",
    ),
    *("@W", "W @ N", "W@W", "W.com N#", "H" * 12, "H" * 40),
)
SEPARATORS = (
    (" ", " "),
    (" ", " "),
    (" ", ". "),
    (": ", ", "),
    ("\n", "\n"),
    (' "', '" '),
)


def generate_surrogate(template: str, rng: random.Random) -> str:
    """Generate a random value from a format template."""
    value = ""
    for symbol in template:
        if symbol in "LX":
            digits = "".join(filter(str.isdigit, value))
            checksum_error = rng.randint(1, 9) if symbol == "X" else 0
            value += str((checksum_error - luhn_sum(digits, 1)) % 10)
        elif symbol == "W":
            value += "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        elif symbol == "H":
            value += rng.choice("0123456789abcdef")
        else:
            bounds = {"#": (0, 9), "N": (1, 9), "B": (0, 255), "G": (256, 999)}.get(
                symbol
            )
            value += str(rng.randint(*bounds)) if bounds else symbol
    return value


def build_synthetic_example(context: str, rng: random.Random) -> tuple[str, list[Span]]:
    """Insert one or two synthetic values into a ``context`` excerpt; return the text and labels."""
    words = context.split()
    insert_idx = rng.randint(0, len(words))
    left_sep, right_sep = rng.choice(SEPARATORS)
    text = " ".join(words[max(0, insert_idx - 3) : insert_idx]) + left_sep
    spans = []
    for i in range(rng.choice((1, 1, 2))):
        text += " " * i
        kind = rng.choice([*FORMATS, *[None] * len(FORMATS)])
        value = generate_surrogate(
            rng.choice(FORMATS.get(kind, HARD_NEGATIVE_FORMATS)), rng
        )
        if kind:
            spans.append((len(text), len(text) + len(value), kind))
        text += value
    return text + right_sep + " ".join(words[insert_idx : insert_idx + 3]), spans
