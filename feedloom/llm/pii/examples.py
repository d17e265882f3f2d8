"""Synthetic training sentences for use when no annotated corpus is available. All values are randomly generated."""

import random
import re
import string
from collections.abc import Iterator

from feedloom.llm.pii.candidates import CONTEXT_KEYWORDS
from feedloom.llm.pii.patterns import Span, extract_digits, iban_remainder, passes_luhn

# Placeholders: # is a digit, N a digit from 2 to 9, B a number up to 255, H a hex group, W a word, ? a check digit.
# Templates that are PII in any context:
_UNAMBIGUOUS_PII_TEMPLATES = {
    "email": "W@W.com|W.W@W.org|W.##@W#.W.com|éW@W.fr|WüW.W@W.de|W [at] W [dot] com|W(at)W.de|W[at]W[.]net|"
    "W at W dot com|W AT W DOT org|W @ W.es",
    "ip": "B.B.B.B|B.B.B.B|B[.]B[.]B[.]B|2001:H:H:H:H:H:H:H|2a02:H::H|fe80::H:H:H:H",
    "card": "N##############?|###############?|N### #### #### ###?|N###-####-####-###?|N### #### #### ####|"
    "3### ###### ####?|3#############?",
    "phone": "+1 (###) ###-####|+1 (N##) ###-####|(N##) ###-####|N##-###-####|N##.###.####|1-N##-###-####|"
    "+N# ## #### ####|+N# ### #######|+33 # ## ## ## ##|+N##########|0# ## ## ## ##|(0##) ########|+N# ### ### ###",
    "iban": "DE??##################|DE?? #### #### #### #### ##|FR?? #### #### #### #### #### ###|"
    "GB?? WEST #### #### #### ##|ES??####################",
    "ssn": "1##-N#-####|4##-N#-####|5##-N#-####",
}
# Templates that are PII only after a matching context keyword:
_AMBIGUOUS_PII_TEMPLATES = {
    "phone": "N#########|0##########|N######|N##-####|0### ######|N## ### ###|N## ## ## ##|0###/#######",
    "card": "4###########?|N##############|################|################|N#################",
    "ssn": "1########|4########",
}
# Templates that look like PII but are negatives after a non-PII context keyword:
_HARD_NEGATIVE_TEMPLATES = (
    "#.#.#.#|#.##.#.###|################|N##-###-####|1##-##-####"
)
# Templates that are never PII:
_NON_PII_TEMPLATES = (
    "20##-0N-1#|1#.0N.19##|0N/2#/20##|20##-0N-2# 1#:3#:4#|1#:3#:4#|19##-20##|19## 20## 20##|(19##) ###-###|# ### ###|"
    "## ### ### ###|#.###.###|#.###.###.###.###|N#######.##|#.########|0.##############|978-#-####-####-#|"
    "978##########|1#########|1############|#######|########|N##.N##.3##.4##|#.#.#.#.#.#|v#.#.#.#|#.#.####.##|"
    "## ## ## ## ## ## ##|### ## # #### ##|##.## ##.## ##.##|##.###### ##.######|W##########W|HHHHHHHH|"
    "H-H-H-############|AB##-#######|XK##ABCD########|W::H|W@#.#.#|W at W.W|W at ##.##|#####-####|"
    "######################"
)
_FILLER_WORDS = "the a of and to is was on for with my our number no. der die und ist le la de est el en y es".split()


def generate_synthetic_examples(count: int = 6000) -> Iterator[tuple[str, list[Span]]]:
    """Yield sentences of one or two values among filler words, with their PII spans. The output is deterministic."""
    rng = random.Random(0)
    for _ in range(count):
        text, spans = _sample_filler(rng, 4), []
        for _ in range(rng.choice((1, 1, 1, 2))):
            kind, keyword_class, templates = _sample_scenario(rng)
            if keyword_class:
                text += (
                    rng.choice(CONTEXT_KEYWORDS[keyword_class].split())
                    + rng.choice((" ", ": "))
                    + _sample_filler(rng, 2)
                )
            value = _fill_template(rng, rng.choice(templates.split("|")))
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value + rng.choice((" ", " ", " ", ", ", ". ", "! ", "\n"))
        yield text + _sample_filler(rng, 3), spans


def _sample_scenario(rng: random.Random) -> tuple[str | None, str | None, str]:
    """Sample a value's PII kind (None for a negative), the class of its preceding keyword if any, and its templates."""
    unambiguous_kind = rng.choice([*_UNAMBIGUOUS_PII_TEMPLATES, "phone", "card"])
    ambiguous_kind = rng.choice(list(_AMBIGUOUS_PII_TEMPLATES))
    scenario_weights = {
        (unambiguous_kind, None, _UNAMBIGUOUS_PII_TEMPLATES[unambiguous_kind]): 7,
        (
            unambiguous_kind,
            unambiguous_kind,
            _UNAMBIGUOUS_PII_TEMPLATES[unambiguous_kind],
        ): 2,
        (ambiguous_kind, ambiguous_kind, _AMBIGUOUS_PII_TEMPLATES[ambiguous_kind]): 2,
        (
            None,
            rng.choice((None, "harmless")),
            _AMBIGUOUS_PII_TEMPLATES[ambiguous_kind],
        ): 2,
        (None, "harmless", _HARD_NEGATIVE_TEMPLATES): 1,
        (None, rng.choice((None, None, "harmless")), _NON_PII_TEMPLATES): 6,
    }
    return rng.choices(list(scenario_weights), list(scenario_weights.values()))[0]


def _sample_filler(rng: random.Random, max_words: int) -> str:
    return "".join(
        f"{word} " for word in rng.choices(_FILLER_WORDS, k=rng.randint(0, max_words))
    )


def _fill_template(rng: random.Random, template: str) -> str:
    generators = {
        "#": lambda: str(rng.randrange(10)),
        "N": lambda: str(rng.randrange(2, 10)),
        "B": lambda: str(rng.randrange(256)),
        "H": lambda: f"{rng.randrange(2**16):x}",
        "W": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))),
    }
    if "??" in template:
        value = re.sub("#", lambda _: generators["#"](), template)
        return value.replace(
            "??", f"{98 - iban_remainder(value.replace('??', '00')):02}"
        )
    value = re.sub("[#NBHW]", lambda match: generators[match[0]](), template)
    candidates = (value.replace("?", digit) for digit in string.digits)
    return next(
        candidate
        for candidate in candidates
        if "?" not in value or passes_luhn(extract_digits(candidate))
    )
