"""Generate labeled examples by inserting synthetic PII and hard negatives into unlabeled text.

All values are randomly generated, not taken from real people.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from kentro.llm.pii import SPANS_SCHEMA, span_lists
from kentro.llm.pii_spans import (
    CUES,
    KINDS,
    OTHER_CUES,
    Span,
    iban_remainder,
    passes_luhn,
)
from kentro.llm.sampling import SampleSize, training_sample

# Placeholders: # is any digit, N a digit from 2 to 9, H a hexadecimal digit and W a word.
_FORMATS = {
    "email": "W@W.com|W.W@W.org|W_##@W.W.net|W.##@W#.W.com|W+W@W.co.uk|W@W-W.de|W#@W.edu",
    "ip": "2HHH:HHHH:HHHH:HHH:HHHH:HHHH:HHH:HHHH|2HHH:HHH::HHHH|fe80::HHH:HHHH:HHHH:HHHH",
    "card": "################|#### #### #### ####|####-####-####-####|3### ###### #####"
    "|3##############|####.####.####.####",
    "phone": "+1 (###) N##-####|(N##) N##-####|N##-N##-####|N##.N##.####|N## N## ####"
    "|1-N##-N##-####|+N# ## #### ####|+N# # ## ## ## ##|+N##########|0# ## ## ## ##"
    "|0N# #######|0N### ######|0N#/#######|+N# (0)## #######|00N# ### ### ###",
    "ssn": "1##-##-####|4##-##-####|5## ## ####|0N#-##-####|7##-##-####",
    "iban": "DE00##################|FR00#######################|ES00####################"
    "|GB00ABCD##############|BE00############",
}
# Formats that count as PII only when preceded by a context cue.
_CUED_FORMATS = {
    "phone": "N#########|N##-####|N## ### ###|0N########",
    "ssn": "4########",
}
_HARD_NEGATIVE_FORMATS = (
    "20##-0N-1#|1#.0N.20##|0N/2#/19##|20##0N1#|20##-0N-2# 1#:3#:4#|1#:3#:0#|19##-20##|N.##.#"
    "|vN.#.#.#|N.##.####.###|N,###,###|N ### ###|N#.###.###,##|N#####.##|N.#########|N#######"
    "|1#########|1############|N########|N#.######, -N#.######|978-#-###-#####-#|978##########"
    "|HHHHHHHH-HHHH-HHHH-HHHH-HHHHHHHHHHHH|HH#########HHHHHHHHHHH#######HHHHHHHHHHH"
    '|"#############aHHHHHHHHHHHHHHHHHH"|HH:HH:HH:HH:HH:HH|N N# N N## N# N N#|19## 19## 20## 20##'
    "|N##, N##, N###, N#|N####-####|N##-N##|@W|W@N.#.#|W@W|W @ N#.##|W::W|AB##CDEF####HHHH####"
    "|########################|W_N#########|N###########"
)
_CUED_HARD_NEGATIVE_FORMATS = (
    "################|N#########|N##-N##-####|N.#.#.#|N###-####-####|N##-#######"
)
_EMAIL_OBFUSCATIONS = [
    (" [at] ", " [dot] "),
    ("(at)", "."),
    (" at ", " dot "),
    (" @ ", "."),
    ("[at]", "."),
]
_SEPARATORS = [" "] * 8 + [
    "\n",
    ", ",
    ". ",
    "; ",
    "!! ",
    " | ",
    "* ",
    '" ',
    ' "',
    " <",
    "> ",
]


def generate_synthetic_examples(
    docs: DataFrame,
    n_examples: int = 6_000,
    sample_size: SampleSize = SampleSize(300, 1 << 20),
) -> DataFrame:
    """Generate short texts (``doc_id``, ``text``) labeled with the ``spans`` of synthetic PII.

    Context words come from a sample of ``docs``, excluding any that could themselves be PII.
    """
    sample = (
        training_sample(docs, sample_size)
        .select("draw", "text")
        .toArrow()
        .sort_by("draw")
    )
    words = (word for text in sample["text"].to_pylist() for word in text.split())
    context_words = [
        word for word in words if len(word) < 30 and not re.search("[0-9@:]", word)
    ] or ["and"]

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"]
            texts, spans = zip(
                *(
                    _ExampleGenerator(seed, context_words).example()
                    for seed in ids.to_pylist()
                )
            )
            yield pa.record_batch(
                {"doc_id": ids, "text": texts, "spans": span_lists(spans)}
            )

    schema = f"doc_id bigint, text string, spans {SPANS_SCHEMA}"
    return docs.sparkSession.range(n_examples).mapInArrow(generate_batches, schema)


class _ExampleGenerator:
    def __init__(self, seed: int, context_words: list[str]) -> None:
        self._draw = random.Random(seed)
        self._prose = context_words

    def example(self) -> tuple[str, list[Span]]:
        rng, text, spans = self._draw, self._words(), []
        for _ in range(rng.randint(1, 3)):
            kind = rng.choice(KINDS) if rng.random() < 0.55 else None
            if has_cue := rng.random() < 0.3:
                cue = rng.choice(CUES.get(kind, OTHER_CUES))
                text += rng.choice([cue, cue.title()]) + rng.choice(
                    [" ", ": ", " is ", " = "]
                )
            value = self._personal(kind, has_cue) if kind else self._look_alike(has_cue)
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value + rng.choice(_SEPARATORS) + self._words()
        return text.rstrip(), spans

    def _words(self) -> str:
        start = self._draw.randrange(len(self._prose))
        return "".join(
            f"{word} " for word in self._prose[start : start + self._draw.randint(0, 9)]
        )

    def _fill(self, formats: str) -> str:
        rng = self._draw
        charsets = {"#": "0123456789", "N": "23456789", "H": "0123456789abcdef"}

        def replace_placeholder(match: re.Match) -> str:
            if match[0] == "W":
                return re.sub(r"\W", "", rng.choice(self._prose).lower()) or "x"
            return rng.choice(charsets[match[0]])

        return re.sub("[#NHW]", replace_placeholder, rng.choice(formats.split("|")))

    def _look_alike(self, has_cue: bool) -> str:
        use_cued_format = has_cue and self._draw.random() < 0.5
        return self._fill(
            _CUED_HARD_NEGATIVE_FORMATS if use_cued_format else _HARD_NEGATIVE_FORMATS
        )

    def _personal(self, kind: str, has_cue: bool) -> str:
        rng, value = self._draw, self._fill(_FORMATS[kind])
        use_variant = rng.random() < 0.5
        if has_cue and use_variant and kind in _CUED_FORMATS:
            return self._fill(_CUED_FORMATS[kind])
        if kind == "email" and use_variant:
            (at, dot), (mailbox, host) = rng.choice(_EMAIL_OBFUSCATIONS), value.split(
                "@"
            )
            return mailbox + at + host.replace(".", dot)
        if kind == "ip" and use_variant:
            return ".".join(str(rng.randrange(256)) for _ in range(4))
        # A mistyped card number is still PII, so only some examples are given a valid check digit.
        if kind == "card" and use_variant:
            candidates = (value[:-1] + digit for digit in "0123456789")
            return next(
                card for card in candidates if passes_luhn(re.sub(r"\D", "", card))
            )
        if kind == "iban":
            value = f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
            return " ".join(re.findall(".{1,4}", value)) if use_variant else value
        return value
