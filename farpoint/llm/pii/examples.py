"""Training examples for unlabeled corpora, built by inserting synthetic PII into corpus text."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.llm.batches import sanitize_text
from farpoint.llm.learning import bounded_sample
from farpoint.llm.pii.formats import KINDS, Span, luhn_checksum, find_pattern_spans

# Templates for each PII kind. Placeholders: # is a digit, ~ a number up to 255, * a name,
# ^ a top-level domain, and = a separator that is consistent within one value.
_PII_TEMPLATES = {
    "email": (
        "*@*.^",
        "*.*@*.^",
        "*.##@*#.*.^",
        "*_*#@*-*.^",
        "* [at] * [dot] ^",
        "*(at)*.^",
        "*.*[at]*.^",
        "* at * dot ^",
    ),
    "ip": ("~.~.~.~", "~.~.~.~", "~[.]~[.]~[.]~", "~.~.~[.]~"),
    "card": (
        "################",
        "####=####=####=####",
        "3###=######=#####",
        "3##############",
    ),
    "phone": (
        "+# (###) ###-####",
        "+##=##=####=####",
        "+###########",
        "+#=###=###=####",
        "(###) ###=####",
        "(0##) ####=####",
        "###=###=####",
        "###=###=####",
        "1=8##=###=####",
        "0#=##=##=##=##",
        "0##=####=####",
        "0###=###=###",
        "0##=###=##=##",
        "0#### ######",
        "0##/#######",
    ),
}
# Components of national phone numbers, combined at random.
_AREA_CODES = ("0#", "0##", "0##", "0###", "0####", "###", "###")
_AREA_CODE_FORMATS = (
    "{}=",
    "{}=",
    "{} ",
    "{}-",
    "({}) ",
    "({}) ",
    "({})",
    "{}/",
    "{} / ",
)
_DIGIT_GROUPINGS = (
    "###=### ##=##=## ###### ###=#### ###=##=## ####### ####=#### ########".split()
)
# Templates for values that resemble PII but are not. Same placeholders, plus & for a hex digit.
_HARD_NEGATIVES = (
    *"# ~ 20## (19##) 19##-20## 20##-0#-1# ##.0#.20## ##/##/20## ##:## #.# v#.~.~ ~.~.~".split(),
    *"$~,###.## ~,###,### +~ +#.#% ###### ######### ############ @* *@* *.^ www.*#.^/*".split(),
    "20##-0#-2# 1#:##:##",
    "version #.#.",
    "~ ### ###",
    "+# ###",
    "pp. ~-~",
    "~ ~ ~ ~",
    "ISBN 978-#-###-#####-#",
    "* @ ~",
    "* dot *",
    "at ~",
    "&&&&&&&&-&&&&-&&&&",
    '*: "' + "&" * 40 + '"',
)
# Formats that may or may not be phone numbers, and the preceding cue words that disambiguate them.
_AMBIGUOUS_NUMBERS = (
    "###=###=####",
    "###=###=####",
    "##########",
    "0#########",
    "0##=####=####",
)
_PHONE_CUES = (
    "tel|phone|telephone|call|call us on|mobile|fax|cell|phone no|phone number".split(
        "|"
    )
)
_NON_PHONE_CUES = (
    "part|order|invoice|serial|item|ref|sku|model|ticket|case|code|id".split("|")
)
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "io", "de", "fr", "es")
_WRAPPER_FORMATS = ("{}",) * 8 + (
    "{}.",
    "{},",
    "{}!!",
    "{}***",
    "({})",
    "<{}>",
    '"{}"',
    "| {} |",
)
# Common words mixed into the filler text so the tagger generalizes to out-of-domain text.
_COMMON_WORDS = (
    "at at the to or of on my me is for with you number today please write from".split()
)


class Example(NamedTuple):
    """A text labeled with all of its PII spans."""

    text: str
    spans: Sequence[Span]


def sample_examples(labeled_docs: DataFrame, size: int = 6_000) -> list[Example]:
    """Sample up to ``size`` examples from rows with ``text`` and ``spans`` of known PII kinds."""
    valid_docs = labeled_docs.filter("text is not null and spans is not null").select(
        "text", "spans"
    )
    return [
        Example(text, [Span(span.kind, span.start, span.end) for span in spans])
        for text, spans in bounded_sample(valid_docs, "text", size).collect()
    ]


def generate_examples(
    docs: DataFrame,
    size: int = 12_000,
    max_passages: int = 1_000,
    passage_chars: int = 400,
    seed: int = 0,
) -> list[Example]:
    """Generate ``size`` examples with filler from up to ``max_passages`` random corpus passages."""
    n_start_positions = F.greatest(F.length("text") - passage_chars + 1, F.lit(1))
    passage = F.substring(
        sanitize_text(), F.pmod(F.hash("doc_id"), n_start_positions) + 1, passage_chars
    )
    sampled = bounded_sample(
        docs.select("doc_id", passage.alias("text")), "doc_id", max_passages
    )
    clean_passages = (
        text for _, text in sampled.collect() if not any(find_pattern_spans(text))
    )
    words = " ".join(clean_passages).split()
    rng = random.Random(seed)
    return [_generate_example(words, rng) for _ in range(size)]


def _generate_example(words: Sequence[str], rng: random.Random) -> Example:
    text, spans = "", []
    for _ in range(rng.randint(1, 3)):
        kind = rng.choice([*KINDS, "phone", None, None, None, None])
        text = text + _random_filler_text(words, rng)
        templates = _PII_TEMPLATES.get(kind, _HARD_NEGATIVES)
        if kind in ("phone", None) and rng.random() < 0.35:
            text = text + _cue(kind, rng)
            templates = _AMBIGUOUS_NUMBERS
        elif kind == "phone" and rng.random() < 0.6:
            templates = [_random_national_phone_template(rng)]
        value = _render_template(kind, rng.choice(templates), rng)
        wrapper = rng.choice(_WRAPPER_FORMATS)
        if kind:
            start = len(text) + wrapper.index("{")
            spans.append(Span(kind, start, start + len(value)))
        text += wrapper.format(value) + rng.choice("   \n")
    padding = " " * rng.choice([0] * 30 + [40])
    return Example((text + _random_filler_text(words, rng)).rstrip() + padding, spans)


def _random_filler_text(words: Sequence[str], rng: random.Random) -> str:
    start = rng.randint(0, len(words))
    filler_words = [*words[start : start + rng.choice([0, 1, 1, 2, 3] * 8 + [25])]]
    extra_word = rng.choice(["", "", "", _random_name(rng), rng.choice(_COMMON_WORDS)])
    filler_words.insert(rng.randint(0, len(filler_words)), extra_word)
    return "".join(f"{word} " for word in filler_words if word)


def _random_national_phone_template(rng: random.Random) -> str:
    """Build a phone template from a random area code, delimiter and subscriber number grouping."""
    area_code = rng.choice(_AREA_CODES)
    subscriber_number = rng.choice(
        [n for n in _DIGIT_GROUPINGS if 9 <= len(area_code) + n.count("#") <= 11]
    )
    return rng.choice(_AREA_CODE_FORMATS).format(area_code) + subscriber_number


def _cue(kind: str | None, rng: random.Random) -> str:
    if kind:
        return rng.choice(_PHONE_CUES) + rng.choice([" ", ": ", ". "])
    return rng.choice(_NON_PHONE_CUES) + rng.choice(
        [" ", ": ", " #", " no ", " no. ", " number "]
    )


def _random_name(rng: random.Random) -> str:
    return "".join(
        rng.choices(string.ascii_lowercase + "aeinorst" * 3, k=rng.randint(2, 10))
    )


def _render_template(kind: str | None, template: str, rng: random.Random) -> str:
    separator = rng.choice("  --.")
    generators = {
        "#": lambda: rng.choice(string.digits),
        "~": lambda: str(rng.randrange(rng.choice([10, 100, 256, 256]))),
        "*": lambda: _random_name(rng),
        "^": lambda: rng.choice(_TOP_LEVEL_DOMAINS),
        "&": lambda: rng.choice("0123456789abcdef"),
        "=": lambda: separator,
    }
    value = re.sub("[#~*^&=]", lambda match: generators[match[0]](), template)
    if kind == "card":
        return value[:-1] + str(
            -luhn_checksum(re.sub("[^0-9]", "", value)[:-1] + "0") % 10
        )
    return value
