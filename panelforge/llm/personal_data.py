"""Personal data in texts: strict formats, and scored candidates beside them.

Mail addresses, network addresses, card numbers and international phone numbers
are found by their formats alone and always reported. Generators then propose
further spans that may overlap: number groups and digit runs that read like a
phone number without country code, written-out mail addresses, strings that look
like credentials, and whatever is assigned to a name like "password". Boosted trees score each proposal by its format and context, and
those above a threshold calibrated for precision are reported too, where they
overlap nothing already found.

No labels are needed: the trees learn from a bounded sample of documents, where
spans of the strict formats (without what gives them away) and well-known
credential formats are positive, and everything else proposed, with made-up
dates, amounts and versions, is negative. Made-up contacts and credentials join
the positive ones, so a kind is found however rare it is in the sample.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from panelforge.llm.boosting import BoostedTrees, fit_trees
from panelforge.llm.tables import map_texts, read_table

Span = tuple[str, int, int]

# Kinds in the order in which spans that start together are listed; the last two are found by score.
KINDS = ["email", "ip", "card", "phone", "contact", "secret"]
# Documents the trees are fitted on, chosen by a hash of the identifier.
TRAINING_DOCUMENTS = 4000
# Share of reported proposals that must be right on held-back ones.
PRECISION = 0.97

_MAIL_NAME_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


def passes_luhn(digits: str) -> bool:
    total = 0
    for k, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + k % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _mails(text: str) -> list[Span]:
    """Each @ with the longest possible name before it and a host behind it; linear in the text's length."""
    out, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _MAIL_NAME_CHARS:
            start -= 1
        host = _MAIL_HOST.match(text, at) if start < at else None
        if host:
            out.append(("email", start, host.end()))
        free = host.end() if host else at + 1
        at = text.find("@", free)
    return out


def strict_spans(text: str) -> list[Span]:
    """Spans of the four strict formats, leftmost first and without overlap within a kind."""
    out = _mails(text)
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                out.append(("ip", *m.span()))
        for m in _CARD.finditer(text):
            digits = re.sub("[ -]", "", m[0]) if m.end() - m.start() <= 40 else ""
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                out.append(("card", *m.span()))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
                    out.append(("phone", *m.span()))
    return sorted(out, key=_place)


def _place(span: Span) -> tuple[int, int, int]:
    return span[1], KINDS.index(span[0]), span[2]


# Generators: generous on purpose, and free to overlap.
_NUMBER_GROUPS = re.compile(r"(?<![0-9])(?=(\(?[0-9]{2,4}\)?(?:[\x20./-]{1,2}[0-9]{2,5}){1,4})(?![0-9]))")
_DIGIT_RUN = re.compile(r"(?<![0-9])[0-9]{9,15}(?![0-9])")
_LONG_NUMBER = re.compile(r"(?<![0-9])[0-9]{12,19}(?![0-9])")
_WRITTEN_MAIL = re.compile(r"[\[(]\x20?at\x20?[\])]", re.IGNORECASE)
_WRITTEN_NAME = re.compile(r"[A-Za-z0-9._%+-]{1,64}\x20?\Z")
_WRITTEN_HOST = re.compile(r"\x20?[A-Za-z0-9-]+(?:\x20?(?:\.|[\[(]\x20?dot\x20?[\])])\x20?[A-Za-z0-9-]+)+", re.IGNORECASE)
# The same without brackets; possessive, so that each word is looked at once.
_SPELLED_MAIL = re.compile(
    r"(?<![A-Za-z0-9._%+-])(?:[A-Za-z0-9._%+-]++\x20dot\x20){0,3}[A-Za-z0-9._%+-]++\x20at\x20"
    r"([A-Za-z0-9-]++)(?:(?:\.|\x20dot\x20)([A-Za-z0-9-]++))+",
    re.IGNORECASE,
)
_SPELLED_DOT = re.compile(r"\x20dot\x20", re.IGNORECASE)
_CREDENTIAL = re.compile(r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]{0,40}[0-9])[A-Za-z0-9_/+-]{12,}+")
# Formats that are credentials beyond doubt: cloud access keys, and values assigned to a telling name.
_KNOWN_CREDENTIAL = re.compile(r"AKIA[0-9A-Z]{16}\Z|gh[pousr]_[A-Za-z0-9]{36}\Z")
_NAMES = ("password", "passwd", "secret", "token", "key")
_NAMED = rf"(?:{'|'.join(_NAMES)})\w{{0,12}}[\"']?\s?[=:]\s?"
_TELLING_NAME = re.compile(_NAMED + r"[\"']?\Z", re.IGNORECASE)
_PASSWORD_NAME = re.compile(r"passw(?:or)?d\w{0,12}[\"']?\s?[=:]\s?[\"']?\Z", re.IGNORECASE)
# What is assigned to such a name: all between quotes, or else up to a space, without the sentence's punctuation.
_NAMED_VALUE = re.compile(
    _NAMED + r"""(?:"([^"\n]++)"|'([^'\n]++)'|["']?([^\s"']++))""", re.IGNORECASE
)
# Words before a digit run that tell a phone number, and those that tell some other number.
_PHONE_WORD = re.compile(
    r"\b(?:phone|tele(?:phone|fon)|tel|mobile|cell|fax|call|dial|text|sms|whatsapp|ring|reach|contact)\w{0,4}\b\W{0,3}(?:\w{1,8}\W{1,3}){0,3}\Z",
    re.IGNORECASE,
)
_OTHER_WORD = re.compile(
    r"(?:\b(?:order|id|isbn|issn|invoice|serial|number|no|nr|code|item|part|version|ref|account|case|ticket|time|timestamp)\b\W{0,3}|[#$€£=_/.,-])\Z",
    re.IGNORECASE,
)
# Ten digits, perhaps after a 1, whose area and exchange codes may be dialled in North America.
_DIALLED = re.compile(r"1?[2-9][0-9]{2}[2-9][0-9]{6}\Z")
# Last parts of host names that are no common words.
_HOST_ENDINGS = frozenset(
    "com org net edu gov mil int info biz io ai app dev co uk us ca au de fr es nl ch eu ru cn jp kr br mx se dk fi pl pt cz "
    "ie nz za example test".split()
)
_ARTICLES = frozenset("a an the this that each every one".split())
_LAST_WORD = re.compile(r"[A-Za-z]+\Z")
_AFTER_AT = re.compile(r"\x20at\x20([A-Za-z]+)", re.IGNORECASE)
_CONTEXT = 32


def proposals(text: str) -> list[Span]:
    """Spans that may be personal data or credentials."""
    out: list[Span] = []
    if _DIGIT.search(text):
        out += [("contact", *m.span(1)) for m in _NUMBER_GROUPS.finditer(text)]
        out += [("contact", *m.span()) for m in _DIGIT_RUN.finditer(text)]
        out += [("secret", *m.span()) for pattern in (_CREDENTIAL, _LONG_NUMBER) for m in pattern.finditer(text)]
    for m in _WRITTEN_MAIL.finditer(text):
        before = max(0, m.start() - 66)
        name, host = _WRITTEN_NAME.search(text[before : m.start()]), _WRITTEN_HOST.match(text, m.end())
        if name and host:
            out.append(("contact", before + name.start(), host.end()))
    lowered = text.lower()  # plain searches spare most texts the slower patterns
    if " dot " in lowered:
        out += [("contact", *m.span()) for m in _SPELLED_MAIL.finditer(text) if _SPELLED_DOT.search(m[0], m.start(1) - m.start() - 1)]
    for m in _NAMED_VALUE.finditer(text) if any(name in lowered for name in _NAMES) else ():
        start, end = m.span(m.lastindex)
        if m.lastindex == 3:
            end = start + len(m[3].rstrip(".,;:!?)]}>")) or end
        out.append(("secret", start, end))
    return list(dict.fromkeys(out))


def _is_dialled(found: str, before: str) -> bool:
    """Whether a run of digits reads like a phone number, by the words before it or else by its own form."""
    if not _DIGIT_RUN.fullmatch(found):
        return False
    return bool(_PHONE_WORD.search(before) or _DIALLED.match(found) and not _OTHER_WORD.search(before))


def _is_spelled_mail(found: str) -> bool:
    """Whether words around "at" and "dot" read like a mail address."""
    m = _SPELLED_MAIL.fullmatch(found)
    return bool(m) and m[2].lower() in _HOST_ENDINGS and m[1].lower() not in _ARTICLES


def _is_assigned(found: str, before: str) -> bool:
    """Whether a telling name stands before a value that can be a credential: any password, or what is no plain word or number."""
    name = _TELLING_NAME.search(before)
    if not name or _PASSWORD_NAME.search(before):
        return bool(name)
    mixed = any(c.isdigit() for c in found) and (len(found) >= 12 or len(found) >= 6 and any(c.isalpha() for c in found))
    return mixed or len(found) >= 12 and "=" in name[0] and " " not in found


def features(text: str, span: Span) -> list[float]:
    """Format of a proposed span and its immediate context."""
    kind, start, end = span
    found, before, after = text[start:end], text[max(0, start - _CONTEXT) : start], text[end : end + 2]
    groups = [len(g) for g in re.findall("[0-9]+", found)] or [0]
    length = end - start
    letters = sum(c.isalpha() for c in found)
    digits = sum(groups)
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(found, found[1:], strict=False))
    return [
        KINDS.index(kind), length, digits, letters / length, len(groups), groups[0], groups[-1], max(groups),
        changes / length, len(set(found)) / length, sum(c.isupper() for c in found) / length,
        found.count("."), found.count("-"), found.count("/"), float("(" in found), float("at" in found.lower()),
        float(before.rstrip("\"' ")[-1:] == "="), float(before.rstrip("\"' ")[-1:] == ":"), float(before[-1:].isalnum()),
        float(after[:1] in ("%", ",", "/")), float(bool(_TELLING_NAME.search(before))), float(bool(_PASSWORD_NAME.search(before))),
        float(bool(_PHONE_WORD.search(before))), float(bool(_OTHER_WORD.search(before))), float(digits == length and passes_luhn(found)),
        *_leading_digits(found), found.count("_"), found.count(" "), float(found[:1].isupper()),
        float(bool(_WRITTEN_MAIL.search(found))), *_mail_words(found),
    ]


def _leading_digits(found: str) -> tuple[int, int, int]:
    """The first digit and those where area and exchange codes begin; -1 where there is none."""
    digits = re.sub("[^0-9]", "", found[:_CONTEXT])
    digits = digits[1:] if len(digits) == 11 and digits[0] == "1" else digits
    return tuple(int(digits[k]) if k < len(digits) else -1 for k in (0, 1, 3))


def _mail_words(found: str) -> tuple[float, float]:
    """Whether the last word may end a host name, and whether an article follows "at"."""
    last, after_at = _LAST_WORD.search(found[-_CONTEXT:]), _AFTER_AT.search(found[:_CONTEXT])
    return float(bool(last) and last[0].lower() in _HOST_ENDINGS), float(bool(after_at) and after_at[1].lower() in _ARTICLES)


@dataclass(frozen=True)
class PersonalDataModel:
    """Scores proposals; one threshold for each kind found by score."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    def scored_spans(self, text: str, taken: list[Span]) -> list[Span]:
        """Proposals above their threshold, the best first, that overlap neither ``taken`` nor each other."""
        proposed = proposals(text)
        if not proposed:
            return []
        scores = self.trees.probability(np.array([features(text, s) for s in proposed]))
        busy = _covered(text, taken)
        out: list[Span] = []
        lengths = np.array([e - s for _, s, e in proposed])
        for k in np.lexsort((-lengths, -scores.round(2))):  # of about equal ones the longer
            kind, start, end = proposed[k]
            if scores[k] >= self.thresholds[kind] and not any(busy[start:end]):
                out.append(proposed[k])
                busy[start:end] = b"\1" * (end - start)
        return out


def _covered(text: str, spans: list[Span]) -> bytearray:
    """One byte for each character, 1 within any of the spans; looking a span up takes no longer in a long text."""
    out = bytearray(len(text))
    for _, start, end in spans:
        out[start:end] = b"\1" * (end - start)
    return out


def _decoys(random: np.random.Generator, count: int) -> list[str]:
    """Made-up numbers that are nobody's: dates, times, amounts, ranges, versions and serial numbers."""

    def n(low: int, high: int) -> int:
        return int(random.integers(low, high))

    makers = [
        lambda: f"{n(1900, 2100)}-{n(1, 13):02d}-{n(1, 29):02d}",
        lambda: f"{n(1, 29):02d}.{n(1, 13):02d}.{n(1900, 2100)}",
        lambda: f"{n(1, 13):02d}/{n(1, 29):02d}/{n(1900, 2100)}",
        lambda: f"{n(1900, 2000)}-{n(2000, 2100)}",
        lambda: f"{n(10, 999)} {n(100, 999)} {n(100, 999)}",
        lambda: f"{n(10, 999)}.{n(100, 999)}.{n(100, 999)}",
        lambda: f"{n(10, 99)}.{n(10, 99)}",
        lambda: f"pages {n(100, 400)}-{n(400, 999)}",
        lambda: f"chapter-{n(1, 99)}-of-the-book",
        lambda: f"covid-19-related-{n(1, 99)}",
        lambda: f"{n(10**11, 10**15)}",
        lambda: f"order {n(10**8, 10**11)}",
        lambda: f"time {n(10**9, 2 * 10**9)}",
        lambda: f"{n(10**9, 2 * 10**9)}",
        lambda: f"key: {n(1, 99)}",
        lambda: f"(key={'abcdefghijkl'[: n(1, 11)]})",
        lambda: f"key: {'abcdefghijkl'[: n(1, 12)]}",
        lambda: "look at polka dot dresses",
    ]
    return [f"the {makers[k % len(makers)]()} of" for k in range(count)]


def _credentials(random: np.random.Generator, count: int) -> list[tuple[str, str]]:
    """Made-up credentials of the known formats and unspaced card numbers, each with a text that holds it."""

    def signs(alphabet: str, length: int) -> str:
        return "".join(alphabet[k] for k in random.integers(0, len(alphabet), length))

    def card() -> str:
        start = "4" + signs(string.digits, 14)
        return next(start + last for last in string.digits if passes_luhn(start + last))

    upper, mixed, hexadecimal = string.ascii_uppercase + string.digits, string.ascii_letters + string.digits, "0123456789abcdef"
    makers = [
        ("use {} for it", lambda: "AKIA" + signs(upper, 16)),
        ("use {} for it", lambda: "ghp_" + signs(mixed, 36)),
        ('the token = "{}" of', lambda: signs(hexadecimal, 39) + "7"),
        ("set api_key={} there", lambda: signs(mixed, 23) + "7"),
        ("my password: {} and", lambda: signs(mixed, 13) + "7"),
        ("pay with {} now", card),
        ("with secret={} in", lambda: signs(string.ascii_lowercase, int(random.integers(12, 30)))),
        ("password={} of", lambda: signs(string.ascii_lowercase, int(random.integers(4, 12)))),
        ("the password: {} of", lambda: signs(string.ascii_lowercase, 6) + signs(string.digits, 1)),
    ]
    made = [(around, make()) for around, make in (makers[k % len(makers)] for k in range(count))]
    return [(around.format(value), value) for around, value in made]


def training_rows(text: str) -> tuple[list[list[float]], list[int]]:
    """Proposals of one text with their labels.

    Positive are those that end a strict phone number or are a strict card
    number, and known kinds of credentials; those that only cut into a strict
    span say nothing.
    """
    rows, labels = [], []
    strict = strict_spans(text)
    phone_starts = {e: s for kind, s, e in strict if kind == "phone"}
    cards = {(s, e) for kind, s, e in strict if kind == "card"}
    phones = _covered(text, [s for s in strict if s[0] == "phone"])
    others = _covered(text, [s for s in strict if s[0] != "phone"])
    for span in proposals(text):
        kind, start, end = span
        card = kind == "secret" and (start, end) in cards
        if any(others[start:end]) and not card:
            continue
        inside = phone_starts.get(end, end) <= start
        if any(phones[start:end]) and not inside:
            continue
        found, before = text[start:end], text[max(0, start - _CONTEXT) : start]
        if kind == "secret":
            right = card or _KNOWN_CREDENTIAL.match(found) or _is_assigned(found, before)
        else:
            right = _WRITTEN_MAIL.search(found) or _is_spelled_mail(found) or _is_dialled(found, before)
        rows.append(features(text, span))
        labels.append(int(bool(inside or right)))
    return rows, labels


def fit_personal_data(rows: list[list[float]], labels: list[int]) -> PersonalDataModel:
    """Fit the trees on three quarters of the proposals, and the thresholds on the rest."""
    random = np.random.default_rng(5)
    for decoy in _decoys(random, 400):
        made = [row for row, label in zip(*training_rows(decoy), strict=True) if not label]  # some pass for card numbers
        rows, labels = rows + made, labels + [0] * len(made)
    # Made-up contacts, so that their formats are known however rare they are in the sample.
    for k in range(420):
        a, b, c = (int(random.integers(*r)) for r in ((100, 999), (100, 999), (1000, 9999)))
        text = [
            f"call ({a}) {b}-{c} now", f"call {a}-{b}-{c} now", f"ask ann{a} [at] mail{b} [dot] example",
            f"call {a}{b}{c} now", f"call {a}{b}{c % 1000:03d} now", f"is 555{200 + b % 800}{c} now", f"ask ann{a if b % 2 else ''} at mail{b if c % 2 else ''} dot com",
        ][k % 7]
        spans = [s for s in proposals(text) if s[0] == "contact" and s[2] - s[1] >= 9 and s[1] <= text.find(" ", 4) + 1]
        rows, labels = rows + [features(text, s) for s in spans], labels + [1] * len(spans)
    for text, value in _credentials(random, 300):
        spans = [s for s in proposals(text) if text[s[1] : s[2]] == value]
        rows, labels = rows + [features(text, s) for s in spans], labels + [1] * len(spans)
    table, truth = np.array(rows, dtype=float), np.array(labels)
    held = random.random(len(truth)) < 0.25
    trees = fit_trees(table[~held], truth[~held])
    scores = trees.probability(table[held])
    thresholds = {}
    for kind in KINDS[4:]:
        own = table[held][:, 0] == KINDS.index(kind)
        thresholds[kind] = _threshold(scores[own], truth[held][own])
    return PersonalDataModel(trees, thresholds)


def _threshold(scores: np.ndarray, truth: np.ndarray) -> float:
    """The lowest score from which on the wanted share of proposals is right; at least one half.

    Where no score gives that share, the best score of a right proposal, so that a kind is never given up.
    """
    order = np.argsort(-scores, kind="stable")
    right = np.cumsum(truth[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(right >= PRECISION)
    return max(0.5, float(scores[order[good[-1]]] if len(good) else scores[truth == 1].max()))


def train_personal_data(docs: DataFrame, limit: int = TRAINING_DOCUMENTS) -> PersonalDataModel:
    """Fit on the proposals in at most ``limit`` documents; only their features reach the driver."""
    chosen = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def make():
        def rows(batch: pa.Array) -> list[pa.Array]:
            made = [training_rows(t or "") for t in batch.to_pylist()]
            return [
                pa.array([r for r, _ in made], pa.list_(pa.list_(pa.float64()))),
                pa.array([n for _, n in made], pa.list_(pa.int64())),
            ]

        return rows

    fields = StructType.fromDDL("features array<array<double>>, labels array<bigint>")
    found = map_texts(texts, "text", ["doc_id"], make, fields).filter("size(labels) > 0").collect()
    found.sort(key=lambda r: (str(r["document"]["doc_id"]), r["features"]))
    return fit_personal_data([f for r in found for f in r["features"]], [n for r in found for n in r["labels"]])


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted(spans, key=_place))


def redacted(text: str, spans: list[Span]) -> str:
    """``text`` with every stretch covered by spans replaced by the kind of its first span, in brackets."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2], KINDS.index(s[0]))):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def find_personal_data(docs: DataFrame, model: PersonalDataModel, carry: list[str], text_column: str = "text") -> DataFrame:
    """Spans of personal data in every whole text.

    Adds ``strict_spans`` and ``spans`` (kind:start:end in code points,
    comma-joined) and ``redacted_text`` (null where nothing was found) beside a
    ``document`` struct of the carried columns. A null text counts as empty and
    has no spans; repeated rows are treated alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        m = shared.value

        def find(texts: pa.Array) -> list[pa.Array]:
            strict, every, clean = [], [], []
            for text in texts.to_pylist():
                base = strict_spans(text or "")
                spans = base + m.scored_spans(text or "", base)
                strict.append(_listed(base))
                every.append(_listed(spans))
                clean.append(redacted(text, spans) if spans else None)
            return [pa.array(c, pa.string()) for c in (strict, every, clean)]

        return find

    fields = StructType([StructField(name, StringType()) for name in ("strict_spans", "spans", "redacted_text")])
    return map_texts(docs, text_column, carry, make, fields)


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_personal_data(docs, train_personal_data(docs), ["doc_id"])
    counts = [F.regexp_count("strict_spans", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS[:4]]
    return found.select(
        "document.doc_id", *counts, F.sha2(F.col("strict_spans").cast("binary"), 256).alias("base_sha256"), "spans"
    )


def redact(docs: DataFrame) -> DataFrame:
    """``docs``, in all its columns, with personal data in ``text`` replaced; ``n_chars`` follows, where there is one."""
    found = find_personal_data(docs, train_personal_data(docs), docs.columns)
    new = {"text": F.coalesce("redacted_text", "document.text")}
    if "n_chars" in docs.columns:
        length = F.char_length("redacted_text").cast(docs.schema["n_chars"].dataType)
        new["n_chars"] = F.coalesce(length, "document.n_chars")
    return found.select(*[new.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns])
