"""Generate synthetic labelled lines to train the starter tagger. All values are random, not real personal data.

Template placeholders: ``#`` is a digit, ``%`` a hexadecimal digit, ``^`` a number up to 255 and ``~`` a word.
"""

from __future__ import annotations

import re
import string
from random import Random

from tunetrail.llm.made_up import prose, word
from tunetrail.llm.pii_patterns import PII_KINDS, passes_luhn
from tunetrail.llm.tagger import Example, Span

_PII_TEMPLATES = {
    "email": [
        f"{local_part}{at}{host}{dot}{tld}"
        for local_part in ("~", "~.~", "~.##", "~_~", "~##")
        for at, dot in [("@", ".")] * 3
        + [
            (" [at] ", " [dot] "),
            ("[at]", "."),
            ("(at)", "(dot)"),
            (" (at) ", "."),
            (" at ", " dot "),
            (" @ ", "."),
        ]
        for host in ("~", f"~#{dot}~", "~-~")
        for tld in ("com", "org", "net", "de", "edu")
    ],
    "ip": ["^.^.^.^"] * 4
    + [
        "2001:db8::%%%%",
        "fe80::%%%:%%%%:%%%%:%%%%",
        "2###:%%%:%%%%:%:%%%%:%%%:%%%%:%%%%",
    ],
    "card": [
        "#" * 16,
        "#" * 16,
        "#" * 15,
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ],
    "phone": [
        *(
            "+# (###) ###-####",
            "+# (###) ###-####",
            "+# ### ### ####",
            "+## ## #### ####",
            "+## ### #######",
        ),
        *(
            "+###########",
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "#-###-###-####",
            "## ## ## ## ##",
        ),
    ],
}
_HARD_NEGATIVE_TEMPLATES = [
    *(
        "#",
        "##",
        "###",
        "####",
        "#####",
        "########",
        "#.#",
        "#.#.",
        "#.##.#",
        "v#.#.##",
        "#,###",
        "#,###,###",
    ),
    *(
        "$##.##",
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "##:##",
        "##:##:##",
        "####-####",
        "###-###",
        "(####)",
    ),
    *(
        "+##",
        "[##]",
        "%" * 8,
        "%" * 32,
        '~ = "' + "%" * 40 + '"',
        "~=" + "%" * 18,
        "~#~##~#",
        "~_~",
        "~-~",
    ),
    *("@~", "~ @ ~", "at ~"),
    *(
        "https://~.~.com/~/###",
        "www.~.org",
        "~.~",
        "~ | ~ | ~ |",
        "~!! ~!!",
        "~*** ~&&& ~$$$",
        "(~)",
        "[~]",
        "~: ~",
    ),
]


def generate_synthetic_examples(count: int, seed: int) -> list[Example]:
    rng = Random(seed)
    return [_generate_example(rng) for _ in range(count)]


def _generate_example(rng: Random) -> Example:
    text, spans = "", []
    for kind in rng.choices(
        [*PII_KINDS, "look-alike", "prose"], (3, 1.5, 2, 3, 7, 14), k=rng.randint(1, 12)
    ):
        if kind in PII_KINDS:
            value = _generate_pii_value(rng, kind)
            spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value + rng.choices((" ", ". ", ", "), (6, 1, 1))[0]
        elif kind == "prose":
            text += prose(rng, rng.randint(1, 5)) + " "
        else:
            text += _fill_template(rng, rng.choice(_HARD_NEGATIVE_TEMPLATES)) + " "
    return Example(text.rstrip() + "\n" * rng.choices((0, 1, 30), (16, 3, 1))[0], spans)


def _generate_pii_value(rng: Random, kind: str) -> str:
    value = _fill_template(rng, rng.choice(_PII_TEMPLATES[kind]))
    if kind != "card":
        return value
    candidates = (value[:-1] + check_digit for check_digit in string.digits)
    return next(card for card in candidates if passes_luhn(re.sub("[ -]", "", card)))


def _fill_template(rng: Random, template: str) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "%": lambda: rng.choice("0123456789abcdef"),
        "^": lambda: str(rng.randrange(rng.choice((10, 256, 256)))),
        "~": lambda: word(rng),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )
