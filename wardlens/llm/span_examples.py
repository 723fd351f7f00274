"""Synthetic annotated lines for training the span model when the user provides no training data.

In a template, # is a digit, ~ a hexadecimal digit, ? a letter, ^ a letter or digit, & a word and % a capitalised word.
"""

import random
import re
import string
from collections.abc import Iterator

from wardlens.llm.identifiers import Span

# Entries are (PII kind, context prefixes, value templates). Prefixes and templates are pipe-delimited.
PII_TEMPLATES = [
    (
        "email",
        "|mail |contact: |write to ",
        "& [at] & [dot] com|&.&(at)&.org|& at & dot net|&##[at]&.de|& @ &.com",
    ),
    ("email", "|mail |contact: |write to ", "& at &.com|&.& at &.org"),
    (
        "ip",
        "|address |host |from ",
        "2001:db8::~~~~:~~~|fe80::~~~~:~~~~:~~~~|~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~",
    ),
    (
        "card",
        "||card |visa ",
        "################|################|#### #### #### ####|####-####-####-####",
    ),
    ("card", "|card |amex ", "3### ###### #####|3###-######-#####"),
    (
        "phone",
        "||call |tel: |fax ",
        "(###) ###-####|###-###-####|###.###.####|0# ## ## ## ##|0#### ######|0##/#######",
    ),
    ("phone", "call |phone |tel. |mobile: ", "##########|### ### ###|###-####"),
    ("ssn", "||SSN |ssn: ", "###-##-####"),
    (
        "secret",
        'token = "|api_key = "|secret: |password=|Bearer |key=',
        f"{'~' * 32}|{'~' * 40}|{'^' * 24}|{'^' * 40}",
    ),
    (
        "secret",
        'token = "|api_key = "|secret: |password=|Bearer |key=',
        f"{'~' * 40}|{'~' * 64}|&_{'^' * 30}",
    ),
    (
        "secret",
        'token = "|api_key = "|secret: |password=|Bearer |key=',
        f"{'?' * 20}|{'?' * 24}|{'?' * 40}",
    ),
    ("name", "Mr. |Mr |Mrs. |Ms. |Dr. |Dr |Prof. ", "%|% %|% %|% %-%"),
    ("name", "Herr |Frau |Mme |Sr. |Sra. |my name is ", "%|% %"),
]

# Hard negatives: (context prefixes, value templates) for values that only resemble PII.
NON_PII_TEMPLATES = [
    (
        "||in |page |version ",
        "#|##|###|19##|20##|#.#|#.##|#####|#.#.##|3##.4##.#.##|9##.###.###.###",
    ),
    (
        "||on |since ",
        "20##-0#-1#|1#/0#/19##|2#.0#.20##|1#:2#|0#:3#:1#|20##-0#-2# 1#:0#:4#|19##-20##",
    ),
    (
        "||costs |about ",
        "$#,###.##|#,###,###|## ###|###.## EUR|##x##|# # ## ### #|##, ##, ###, ####|### ### ## ###",
    ),
    (
        "order |invoice no. |ISBN |tracking |id=",
        f"########|##########|978-#-###-#####-#|{'#' * 13}|{'#' * 18}",
    ),
    (
        "||commit |sha |checksum: ",
        f"{'~' * 7}|{'~' * 32}|{'~' * 40}|&##|%#|{'#' * 12}|{'#' * 22}",
    ),
    ("||the |follow ", "@&|& dot &|& at &|& @ &|name is &|Dr. &|Frau &|% % #|%-% #.#"),
    ("||the ", "&&|&&&|&&&&|%&&|%&&&|&é&&|&ñ&ü&|%ó&&|&%|%%"),
    ("||the |THE ", "% %|% % %|% % % %|% % % % % %|% % % % % % % % % %|%-% %|% %-%"),
]

_SEPARATORS = [" "] * 12 + [", ", ", ", ". ", ". ", "! ", " - ", '" ', " | "]


def generate_synthetic_examples(
    count: int = 50 * len(PII_TEMPLATES + NON_PII_TEMPLATES), seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield lines of random words around one value, with its span if it is PII, cycling through the template groups."""
    rng = random.Random(seed)

    def generate_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))

    def fill_template(template: str) -> str:
        letters = string.ascii_letters
        alphabets = {
            "#": string.digits,
            "~": "0123456789abcdef",
            "?": letters,
            "^": letters + string.digits * 2,
        }
        filled = re.sub(
            "[#~?^]", lambda match: rng.choice(alphabets[match[0]]), template
        )
        return re.sub(
            "[&%]",
            lambda match: (
                generate_word() if match[0] == "&" else generate_word().title()
            ),
            filled,
        )

    def generate_filler() -> str:
        return "".join(
            fill_template(rng.choice("&&&&%")) + rng.choice(_SEPARATORS)
            for _ in range(rng.randint(0, 4))
        )

    template_groups = [*PII_TEMPLATES, *((None, *group) for group in NON_PII_TEMPLATES)]
    for index in range(count):
        kind, cues, templates = template_groups[index % len(template_groups)]
        prefix = generate_filler() + rng.choice(cues.split("|"))
        value = fill_template(rng.choice(templates.split("|")))
        suffix = rng.choice(
            [
                "",
                rng.choice(_SEPARATORS) + generate_word() + " " + generate_filler(),
                ". " + fill_template("% ") + generate_filler(),
            ]
        )
        spans = [Span(kind, len(prefix), len(prefix) + len(value))] if kind else []
        yield prefix + value + '"' * prefix.endswith('"') + suffix, spans
