"""Generate synthetic labelled PII examples from an unlabelled corpus.

Random values are inserted between words of the corpus: PII in many formats, and hard negatives
that only resemble PII. All values are synthetic.
"""

import re
import string
from collections.abc import Iterator, Sequence
from random import Random

from rentlens.llm.pii_patterns import Span, luhn_remainder

Example = tuple[str, list[Span]]

# In a template, {d4} expands to 4 random digits and {l3-8} to 3 to 8 random letters. Besides these
# alphabets, {o} is an octet (0-255), {t} is a top-level domain, and {k} and {w} are a valid and an
# invalid Luhn check digit. Angle brackets, if present, delimit the value; the rest is context.
_ALPHABETS = {
    "d": string.digits,
    "n": "23456789",
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase,
    "h": "0123456789abcdef",
    "c": string.ascii_uppercase + "234567",
    "x": string.ascii_letters + string.digits,
}
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "de", "fr", "es", "io", "uk")
_MAILBOX_TEMPLATES = (
    "{l3-9}",
    "{l3-7}.{l3-8}",
    "{l3-7}.{d1-3}",
    "{l3-7}{d1-4}",
    "{l1-6}_{l3-7}",
)
_MAIL_HOST_TEMPLATES = (
    "{l4-9}.{t}",
    "{l3-5}{d1}.{l4-8}.{t}",
    "{l2-6}.{l4-8}.{t}",
    "{l3-6}-{l3-6}.{t}",
)
_EMAIL_OBFUSCATIONS = (
    ("@", "."),
    (" @ ", "."),
    ("[at]", "."),
    (" (at) ", "."),
    (" at ", " dot "),
    (" [at] ", " [dot] "),
    ("(at)", "(dot)"),
)
_CARD_TEMPLATES = (
    "4{d14}{k}",
    "5{d14}{k}",
    "37{d12}{k}",
    "4{d3} {d4} {d4} {d3}{k}",
    "5{d3}-{d4}-{d4}-{d3}{k}",
    "4{d3}.{d4}.{d4}.{d3}{k}",
    "34{d2} {d6} {d4}{k}",
)
_PII_TEMPLATES = {
    "email": [
        f"{mailbox}@{host}".replace("@", at).replace(".", dot)
        for mailbox in _MAILBOX_TEMPLATES
        for host in _MAIL_HOST_TEMPLATES
        for at, dot in _EMAIL_OBFUSCATIONS
    ],
    "ip": (
        "{o}.{o}.{o}.{o}",
        "10.{o}.{o}.{o}",
        "<{o}.{o}.{o}.{o}>:{d2-4}",
        "{o}[.]{o}[.]{o}[.]{o}",
        "2{h3}:{h4}:{h4}:{h2-4}:{h4}:{h3-4}:{h4}:{h4}",
        "fe80::{h4}:{h4}:{h4}:{h4}",
    ),
    "card": _CARD_TEMPLATES,
    "phone": (
        "+1 ({n1}{d2}) {d3}-{d4}",
        "+1-{n1}{d2}-{d3}-{d4}",
        "+{d2} {d2} {d4} {d4}",
        "+{d2} {d3} {d6-8}",
        "+{d11-12}",
        "({n1}{d2}) {d3}-{d4}",
        "{n1}{d2}-{d3}-{d4}",
        "{n1}{d2}.{d3}.{d4}",
        "1-8{d2}-{d3}-{d4}",
        "0{d2} {d4} {d4}",
        "0{d1} {d2} {d2} {d2} {d2}",
        "0{d2-4}/{d6-7}",
        "Tel. <0{d9-10}>",
        "phone: <{n1}{d9}>",
        "call <{n1}{d2} {d3} {d4}>",
    ),
    "ssn": ("{d3}-{d2}-{d4}", "SSN <{d3}-{d2}-{d4}>", "SSN: <{d9}>"),
    "iban": (
        "DE{d2} {d4} {d4} {d4} {d4} {d2}",
        "GB{d2} {u4} {d4} {d4} {d4} {d2}",
        "FR{d2} {d4} {d4} {d4} {d4} {d4} {d3}",
        "ES{d2} {d4} {d4} {d4} {d4} {d4}",
        "{u2}{d20-25}",
    ),
    "secret": (
        "password=<{h7-24}{d1}>",
        "password: <{x5-14}{d1}>",
        'passwd = "<{x6-18}{d1}>"',
        'token = "<{h31-63}{d1}>"',
        "token=<{x20-40}{d1}>",
        "api_key=<{x20-40}{d1}>",
        '"secret": "<{h15-47}{d1}>"',
        "Bearer <{x24-48}{d1}>",
        "AKIA{c8}{n1}{c7}",
        "ghp_{x35}{d1}",
        "sk-{x31-47}{d1}",
    ),
}
_HARD_NEGATIVE_TEMPLATES = (
    *(card.replace("{k}", "{w}") for card in _CARD_TEMPLATES),
    *(
        "{d1-4}",
        "{d5-9}",
        "19{d2}",
        "20{d2}",
        "{d1-3} {d1-3} {d1-3}",
        "{d1-2}, {d1-2}, {d1-2}",
    ),
    *(separator.join(["{d1-2}"] * 9) for separator in (" ", ", ", ",", "; ", " | ")),
    *(
        "20{d2}-{d2}-{d2}",
        "{d2}.{d2}.20{d2}",
        "{d1-2}/{d2}/{d4}",
        "19{d2}-20{d2}",
        "({d4})",
    ),
    *(
        "{d2}:{d2}",
        "{d2}:{d2}:{d2}",
        "20{d2}-{d2}-{d2} {d2}:{d2}:{d2}",
        "{d1-3}-{d2-4}",
    ),
    *(
        "${d1-4}.{d2}",
        "{d1-3},{d3},{d3}",
        "{d1-3} {d3} {d3}",
        "{d1-2}.{d1-2}%",
        "+{d1-3}",
    ),
    *("{d1}.{d1}", "v{d1}.{d1-2}.{d1-2}", "{d1}.{d1-2}.{d1-3}", "{u1}{l4-6}-{d1}.{d1}"),
    *("{n1}9{d1}.{o}.{o}.{o}", "{o}.{o}.{o}.{n1}8{d1}", "{d2}.{d4-6}, -{d2-3}.{d4-6}"),
    *(
        "ISBN 978-{d1}-{d3}-{d5}-{d1}",
        "#{d4-10}",
        "order {d8-12}",
        "{u2-3}-{d3-6}",
        "[{d1-2}]",
    ),
    *("commit {h39}{d1}", "{h6-11}{d1}", "md5={h31}{d1}", "{h8}-{h4}-4{h3}-{h4}-{h12}"),
    *(
        "{l2-8}={d1-5}",
        '{l3-8} = "{l3-8}{d1}"',
        "{l3-8}: {d1-6}",
        "{l1-6}{d1-3}",
        "{d1-3}{l2}",
    ),
    *("@{l4-9}", "{d1-2} @ {d1-3}.{d2}", "{l3-6} dot {l3-8}", "at {d1-2}"),
    "https://{l4-8}.{t}/{l3-6}/{d2-7}",
)
_NOISE_TEMPLATES = (
    "{l2-7} ",
    "{l2-7} ",
    "{l2-7}",
    "{d1-4} ",
    "{d1-2}",
    "at ",
    *"..,:;'`/()[]-_|",
    ". ",
)
_SUFFIXES = (" ", " ", " ", " ", ". ", ", ", "\n", ".\n")
_PREFIXES = (" ", " ", " ", " ", " ", "\n", ": ", " (")


def generate_examples(
    words: Sequence[str], count: int, seed: int = 0
) -> Iterator[Example]:
    """Yield `count` short texts with their PII spans, each with one or two values among `words`."""
    rng = Random(seed)

    def sample_context() -> str:
        if not words or rng.random() < 0.2:
            return _fill_template(
                "".join(rng.choices(_NOISE_TEMPLATES, k=rng.randint(0, 10))), rng
            ).strip()
        start = rng.randrange(len(words))
        return " ".join(words[start : start + rng.randint(0, 3)])

    for _ in range(count):
        text, spans = "", []
        for _ in range(rng.randint(1, 2)):
            kind = rng.choice(list(_PII_TEMPLATES)) if rng.random() < 0.55 else None
            rendered = _fill_template(
                rng.choice(_PII_TEMPLATES.get(kind, _HARD_NEGATIVE_TEMPLATES)), rng
            )
            before, value, after = re.split(
                "[<>]", rendered if "<" in rendered else f"<{rendered}>"
            )
            prefix = rng.choice(_PREFIXES)
            text += sample_context() + prefix + before
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value + after + ")" * prefix.endswith("(") + rng.choice(_SUFFIXES)
        yield text + sample_context(), spans


def _fill_template(template: str, rng: Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        name, min_length, max_length = match.groups()
        if name == "o":
            return str(rng.randrange(256))
        if name == "t":
            return rng.choice(_TOP_LEVEL_DOMAINS)
        length = rng.randint(int(min_length), int(max_length or min_length))
        return "".join(rng.choices(_ALPHABETS[name], k=length))

    value = re.sub(r"\{([^kw])(\d+)?(?:-(\d+))?\}", expand_placeholder, template)
    check_digit = -luhn_remainder(re.sub(r"\D", "", value) + "0") % 10
    return value.format(k=check_digit, w=(check_digit + rng.randint(1, 9)) % 10)
