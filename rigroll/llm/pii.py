"""Find personal data: sure patterns, and boosted trees over a wide net of candidates.

Mail and network addresses, card and phone numbers in their strict forms are always
reported.  Generators with high recall propose more, overlapping spans: spelt-out mail
addresses, numbers in groups with and without their first or last group, dotted numbers.
Boosted trees judge a candidate by its format and its surroundings.

The trees learn from the corpus itself: candidates of strict form count as personal data,
clearly different ones do not.  Spelt-out addresses, and numbers grouped like a phone number
of strict form, may be either and are left out of training.  Features leave out what makes
the form strict (the plus sign, the check digit, the @), so what is like personal data in all
else scores high.  Each kind has its threshold, set on candidates kept out of training at the
least score from which on ``PRECISION`` of them are personal data; a kind without one gets
nothing added.

Texts are read whole, once.  Training takes all candidates: equal ones are counted, and the
trees grow from sums over the counts, which Spark adds up.  Offsets are in code points, ends
exclusive.

Odd input: null text has nothing personal.  Repeated rows are judged alike, and an empty
table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigroll.llm.boosting import BINS, BoostedTrees, grow, value_sums
from rigroll.session import stored

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.95
SCORE_STEPS = 1024  # thresholds are multiples of one part of this many
FEW = 100_000  # different examples that one process adds up

_MAIL_NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[^0-9]+")

_SPELT_MAIL = re.compile(r"(?<!\S)[\w.+-]{1,64} ?(?:@|\(at\)|\[at\]) ?[\w-]{1,64}(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]{1,64}){1,5}")
_NUMBER = re.compile(r"(?<![\w.])\(?[0-9]{1,19}+(?:[ ().-]{1,2}[0-9]{1,19}+){0,7}(?!\w)")
_GROUP = re.compile(r"[0-9]+")
_SPELT_AT = re.compile(r" ?(?:@|\(at\)|\[at\]) ?")
_SPELT_DOT = re.compile(r" ?(?:\(dot\)|\[dot\]) ?")
_N_FEATURES = 13
_N_FORMAT = 10  # the first features tell the format, the others the surroundings


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of personal data in strict form, in order."""
    found = []
    at = text.find("@")
    last = 0
    while at >= 0:
        name = len(text[last:at]) - len(text[last:at].rstrip(_MAIL_NAME))
        host = _MAIL_HOST.match(text, at + 1) if name else None
        if host:
            found.append((at - name, 0, host.end()))
        last = host.end() if host else at + 1
        at = text.find("@", last)
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _DIGITS.sub("", m[0])
            if 14 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_DIGITS.sub("", m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def candidates(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, kind, end) of everything that might be personal data; spans may overlap."""
    if "@" in text or "(at)" in text or "[at]" in text:
        for m in _SPELT_MAIL.finditer(text):
            yield m.start(), 0, m.end()
    for m in _NUMBER.finditer(text):
        if m.end() - m.start() < 7:
            continue
        groups = [g.span() for g in _GROUP.finditer(text, m.start(), m.end())]
        spans = {(groups[0][0], groups[-1][1])}
        if len(groups) > 2:
            spans |= {(groups[1][0], groups[-1][1]), (groups[0][0], groups[-2][1])}
        for start, end in sorted(spans):
            digits = len(_DIGITS.sub("", text[start:end]))
            if digits >= 7:
                dotted = len(groups) == 4 and all(text[a[1] : b[0]] == "." for a, b in zip(groups, groups[1:]))
                yield start, 1 if dotted else 2 if digits >= 14 else 3, end


def _features(text: str, start: int, kind: int, end: int) -> list[int]:
    span = text[start:end]
    if kind == 0:
        span = _SPELT_DOT.sub(".", _SPELT_AT.sub("@", span))
    groups = [len(g) for g in _GROUP.findall(span)]
    before = text[max(0, start - 24) : start].split(" ")
    sign = text[start - 1 : start].lstrip("+") or text[max(0, start - 2) : start - 1]
    raw = (
        kind, len(span) // 2, sum(groups), len(groups), max(groups, default=0), groups[0] if groups else 0,
        groups[-1] if groups else 0, span.count(" "), span.count("-"), span.count("."),
        1 + "\n ".find(sign) if sign else 0, len(before[-2]) if len(before) > 1 else 0,
        1 + " \n.,;)".find(text[end : end + 1]) if end < len(text) else 0,
    )
    return [min(v, BINS - 1) for v in raw]


_SPAN = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
_CANDIDATE = pa.list_(pa.struct([
    ("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_()), ("features", pa.list_(pa.int32())),
]))


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, proposed = [], []
        for text in batch.column("text").to_pylist():
            text = text or ""
            strict = strict_spans(text)
            spans.append([{"start": a, "kind": k, "end": b} for a, k, b in strict])
            known = {(b, k) for _, k, b in strict}  # a leading plus sign is not part of a candidate
            proposed.append([
                {"start": a, "kind": k, "end": b, "strict": (b, k) in known, "features": _features(text, a, k, b)}
                for a, k, b in candidates(text)
            ])
        yield pa.record_batch([batch.column("row"), pa.array(spans, _SPAN), pa.array(proposed, _CANDIDATE)], names=["row", "strict", "candidates"])


def _examples(found: DataFrame) -> DataFrame:
    """(features, strict, train, tune): all candidates to learn from, equal ones counted.

    Left out are those not in strict form that may be personal data all the same: addresses
    without spaces once their signs are put in, and numbers in several groups with the format
    of a strict phone number.  A wrong check digit or byte rules the others out.  A third of
    equal candidates is kept to ``tune`` the thresholds.
    """
    each = found.select(F.explode("candidates").alias("c")).select("c.features", "c.strict")
    counted = stored(each.groupBy("features", "strict").agg(F.count(F.lit(1)).alias("n")), "personal-data-counts")
    value = F.col("features").getItem
    form = F.slice("features", 1, _N_FORMAT).alias("form")
    phones = counted.where(F.col("strict") & (value(0) == 3)).select(form).distinct()
    spelt = (value(0) == 0) & (value(7) == 0)
    others = counted.where(~F.col("strict") & ~spelt).withColumn("form", form)
    clear = others.where(value(3) <= 1).unionByName(others.where(value(3) > 1).join(phones.hint("merge"), "form", "left_anti"))
    tune = F.floor((F.col("n") + F.pmod(F.xxhash64("features"), F.lit(3))) / 3)
    return stored(
        counted.where("strict").unionByName(clear.drop("form")).select("features", "strict", (F.col("n") - tune).alias("train"), tune.alias("tune")),
        "personal-data-examples",
    )


def _summed(measure, batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    """The sum of ``measure(x, y, n)`` over batches of examples (features, strict, n)."""
    return sum(
        measure(
            batch.column("features").flatten().to_numpy().reshape(-1, _N_FEATURES),
            batch.column("strict").to_numpy(zero_copy_only=False).astype(float),
            batch.column("n").to_numpy(),
        )
        for batch in batches
    )


def _adder(examples: DataFrame, few: int):
    """A function that sums up ``measure(x, y, n)`` over ``examples``, which are not none.

    Every tree asks twice.  A ``few`` examples are fetched once and added up here; more
    stay in Spark, and only their sums are fetched.
    """
    size = examples.count()
    if size <= few:
        batches = examples.toArrow().to_batches()
        return lambda measure: _summed(measure, batches)
    spread = stored(examples.repartition(-(-size // few)), "personal-data-spread")

    def add(measure) -> np.ndarray:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sums = _summed(measure, [batch])
                yield pa.record_batch([pa.array([sums.tobytes()]), pa.array([list(sums.shape)])], names=["sums", "shape"])

        parts = spread.mapInArrow(run, "sums binary, shape array<long>").toLocalIterator()
        return sum(np.frombuffer(part["sums"]).reshape(part["shape"]) for part in parts)

    return add


def _score_counts(model: BoostedTrees):
    """Candidates by kind and score: how many, and how many of strict form."""

    def measure(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> np.ndarray:
        places = x[:, 0] * (SCORE_STEPS + 1) + (model.chance(x) * SCORE_STEPS).astype(int)
        size = len(KINDS) * (SCORE_STEPS + 1)
        return np.stack([np.bincount(places, v, size).reshape(len(KINDS), -1) for v in (n, n * y)])

    return measure


def learn(found: DataFrame, precision: float = PRECISION, few: int = FEW) -> tuple[BoostedTrees, np.ndarray]:
    """Trees from two thirds of the candidates, a threshold for each kind from the rest."""
    thresholds = np.full(len(KINDS), np.inf)
    examples = _examples(found)
    n, strict, tune = examples.agg(F.sum("train"), F.sum(F.when(F.col("strict"), F.col("train")).otherwise(0)), F.sum("tune")).first()
    if not strict or not tune:
        return BoostedTrees(), thresholds
    # Where all candidates are personal data, there is nothing to tell apart.
    model = BoostedTrees()
    if strict < n:
        add = _adder(examples.where("train > 0").select("features", "strict", F.col("train").alias("n")), few)
        model = grow(lambda trees, test: add(lambda x, y, n: value_sums(x, y, n, trees, test)), strict / n)
    counts = _adder(examples.where("tune > 0").select("features", "strict", F.col("tune").alias("n")), few)(_score_counts(model))
    all_, right = np.cumsum(counts[:, :, ::-1], axis=2)[:, :, ::-1]  # with this score or a higher one
    for kind in range(len(KINDS)):
        good = np.flatnonzero((counts[0, kind] > 0) & (right[kind] >= precision * all_[kind]))
        if len(good):
            thresholds[kind] = good[0] / SCORE_STEPS
    return model, thresholds


def _select(model: BoostedTrees, thresholds: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for strict, proposed in zip(batch.column("strict").to_pylist(), batch.column("candidates").to_pylist()):
                chosen = []
                if proposed and thresholds.min() <= 1:
                    scores = model.chance(np.array([c["features"] for c in proposed]))
                    taken = [(s["start"], s["end"]) for s in strict]
                    # The best of overlapping candidates stays, if no strict span covers it.
                    for i in np.argsort(-scores, kind="stable"):
                        c = proposed[int(i)]
                        if scores[i] >= thresholds[c["kind"]] and all(c["end"] <= a or b <= c["start"] for a, b in taken):
                            taken.append((c["start"], c["end"]))
                            chosen.append({k: c[k] for k in ("start", "kind", "end")})
                out.append(sorted(strict + chosen, key=lambda s: (s["start"], s["kind"], s["end"])))
            yield pa.record_batch([batch.column("row"), batch.column("strict"), pa.array(out, _SPAN)], names=["row", "strict", "spans"])

    return run


def personal_data(rows: DataFrame) -> DataFrame:
    """(row, strict, spans) for ``rows`` of (text, row): spans in strict form, and all."""
    kind = rows.schema["row"].dataType.simpleString()
    span = "array<struct<start:int,kind:int,end:int>>"
    found = stored(
        rows.select("text", "row").mapInArrow(
            _scan, f"row {kind}, strict {span}, candidates array<struct<start:int,kind:int,end:int,strict:boolean,features:array<int>>>"
        ),
        "personal-data",
    )
    model, thresholds = learn(found)
    return found.select("row", "strict", "candidates").mapInArrow(_select(model, thresholds), f"row {kind}, strict {span}, spans {span}")


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")
