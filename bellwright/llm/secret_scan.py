"""Detect credentials in text using only native Spark expressions.

Three regex rules match known secret formats. Other long tokens are scored by two character-level
Markov models, one for random strings and one for ordinary words and identifiers. A token is flagged
if its log-likelihood ratio reaches a threshold. Scanning is a projection and needs no shuffle.
"""

import json
import math
import string
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bellwright.llm.expressions import split_around_spans, indexes, let, offsets, span


class Rule(NamedTuple):
    """A regex rule. The secret is ``group``, which must end the match and meet ``min_length``."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Known credential formats. This order breaks ties between spans with the same start.
RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Rule("access", "AKIA[A-Z0-9]{12,}"),
    Rule("hex", "[0-9a-f]{32,}"),
)
MODEL_KIND = "random"

# Markov states: 0 is the start state, and token characters are numbered from 1.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
_STATES = len(ALPHABET) + 1
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"


@dataclass(frozen=True)
class SecretModel:
    """Secret detector that stores the two models' log-probability ratio for each state transition.

    A token is flagged if it has at least ``min_length`` characters and its log-likelihood ratio is
    at least ``min_ratio``.
    """

    step_ratios: tuple[float, ...]
    min_length: int = 16
    min_ratio: float = 12.0

    @classmethod
    def train(
        cls, samples: DataFrame, smoothing: float = 0.5, **thresholds: float
    ) -> "SecretModel":
        """Fit both Markov models on the ``sample`` column, labelled by ``is_random``.

        Rows with a null in either column are dropped, and duplicates are counted every time. Empty
        input produces identical models, which flag nothing.
        """
        transitions = samples.dropna(subset=["sample", "is_random"]).select(
            "is_random", F.explode(_steps(F.col("sample"))).alias("step")
        )
        counts = {label: [smoothing] * _STATES**2 for label in (True, False)}
        for label, transition, count in (
            transitions.groupBy("is_random", "step").count().collect()
        ):
            counts[label][transition] += count
        random_logp, ordinary_logp = (
            _log_probabilities(counts[label]) for label in (True, False)
        )
        return cls(
            tuple(round(a - b, 3) for a, b in zip(random_logp, ordinary_logp)),
            **thresholds,
        )

    def log_likelihood_ratio(self, token: Column) -> Column:
        log_ratios = F.from_json(F.lit(json.dumps(self.step_ratios)), "array<double>")
        return F.aggregate(
            _steps(token), F.lit(0.0), lambda acc, index: acc + log_ratios[index]
        )

    def secrets(self, text: Column) -> Column:
        """Return each secret's ``kind``, ``start`` and ``end``, sorted by start and rule order.

        Offsets are in code points. A span covers the full match, and ``value_start`` marks where
        the sensitive value begins, after a label such as ``password=``. The rules and the models
        run independently, so one secret may be reported under several kinds.
        """
        text = F.coalesce(text, F.lit(""))
        token_pattern = (
            f"(?<!{_TOKEN_CHARACTER}){_TOKEN_CHARACTER}{{{self.min_length},}}"
        )
        model_spans = _find_rule_spans(
            text,
            Rule(MODEL_KIND, token_pattern),
            lambda token: self.log_likelihood_ratio(token) >= self.min_ratio,
        )
        ranked_spans = F.transform(
            F.array(*(_find_rule_spans(text, rule) for rule in RULES), model_spans),
            lambda spans, rank: F.transform(
                spans, lambda x: F.array(x["start"], rank, x["end"], x["value_start"])
            ),
        )
        kinds = F.lit([*(rule.kind for rule in RULES), MODEL_KIND])
        return F.transform(
            F.sort_array(F.flatten(ranked_spans)),
            lambda x: F.struct(
                kinds[x[1]].alias("kind"),
                x[0].alias("start"),
                x[2].alias("end"),
                x[3].alias("value_start"),
            ),
        )

    def redacted(self, text: Column, placeholder: str = "<SECRET>") -> Column:
        """Replace each merged span of secret values with ``placeholder``, preserving labels."""
        redacted_text = let(
            let(self.secrets(text), _merge_spans),
            lambda merged_spans: F.array_join(
                split_around_spans(text, merged_spans), placeholder
            ),
        )
        return F.when(text.isNotNull(), redacted_text)


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Return ``doc_id`` and `SecretModel.secrets` for every row, including null or duplicate ids.

    Null and empty texts have no secrets. Long texts are not truncated. Other columns are ignored.
    """
    return docs.select("doc_id", model.secrets(F.col("text")).alias("secrets"))


def redact_secrets(
    docs: DataFrame, model: SecretModel, length_column: str | None = None
) -> DataFrame:
    """Redact secrets in ``text``, preserving all rows and columns. Null text stays null.

    If given, ``length_column`` is updated to the new length for rows whose text changed.
    """
    df = docs.select(
        F.struct("*").alias("row"), model.redacted(F.col("text")).alias("text")
    )
    updated = df.row.withField("text", df.text)
    if length_column:
        new_length = F.when(df.text != df.row["text"], F.length("text"))
        updated = updated.withField(
            length_column, F.coalesce(new_length, df.row[length_column])
        )
    return df.select(updated.alias("row")).select("row.*")


def build_training_samples(docs: DataFrame, sample_documents: int = 1000) -> DataFrame:
    """Generate synthetic data for `SecretModel.train` from a corpus without labelled secrets.

    Negative samples combine words from about ``sample_documents`` hash-sampled documents into
    common identifier styles. Positive (random) samples are digests in common encodings.
    """
    is_sampled = (
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(docs.count(), 1)))
        < sample_documents
    )
    word_pattern = r"(?<![A-Za-z0-9+/_-])[A-Za-z][a-z]*+"
    phrase_pattern = F.lit(r"[^A-Za-z0-9+/_-]++".join([word_pattern] * 3))
    words = F.split(F.lower("phrase"), "[^a-z]+")
    pascal_case = F.array_join(F.transform(words, F.initcap), "")
    digits = F.abs(F.hash("phrase").cast("long")).cast("string")
    ordinary_variants = F.array(
        *(F.array_join(words, separator) for separator in ("", "_", "-", "/")),
        *(F.upper(F.array_join(words, separator)) for separator in ("", "_")),
        pascal_case,
        F.concat(pascal_case, F.right(digits, F.lit(2))),
        F.concat_ws("-", words, F.right(digits, F.lit(4)), F.left(digits, F.lit(2))),
        F.concat_ws("_", words[0], F.right(digits, F.lit(3)), words[1]),
        F.concat_ws(
            "/", words[0], F.right(digits, F.lit(4)), F.left(digits, F.lit(2)), words[1]
        ),
        F.concat(digits, F.reverse(digits)),
    )
    digest = F.sha2("phrase", 256)
    base64 = F.base64(F.unhex(digest))
    base36 = F.concat(
        *(F.conv(F.substring(digest, start, 15), 16, 36) for start in (1, 16))
    )
    random_variants = F.array(
        digest,
        F.upper(digest),
        base64,
        F.translate(base64, "+/", "-_"),
        base36,
        F.lower(base36),
    )

    def pick_by_hash(variants: Column) -> Column:
        return let(variants, lambda arr: arr[F.pmod(F.xxhash64("phrase"), F.size(arr))])

    return (
        docs.where(is_sampled)
        .select(
            F.explode(F.regexp_extract_all("text", phrase_pattern, 0)).alias("phrase")
        )
        .select(
            pick_by_hash(ordinary_variants).alias("word"),
            F.left(pick_by_hash(random_variants), F.lit(20)).alias("key"),
        )
        .selectExpr("stack(2, word, false, key, true) AS (sample, is_random)")
    )


def _find_rule_spans(
    text: Column, rule: Rule, predicate=lambda value: F.lit(True)
) -> Column:
    """Return the spans of a rule's valid matches, computing offsets only if there are any."""

    def is_secret(value: Column) -> Column:
        return (F.length(value) >= rule.min_length) & predicate(value)

    def to_span(candidate: Column, end: Column) -> Column:
        match_span = span(end - F.length(candidate["match"]), end)
        return match_span.withField("value_start", end - F.length(candidate["value"]))

    def build_spans(values: Column) -> Column:
        matches = (
            F.regexp_extract_all(text, F.lit(rule.pattern), 0) if rule.group else values
        )
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(values))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(
            F.arrays_zip(matches.alias("match"), values.alias("value")),
            F.slice(offsets(lengths), 2, F.size(values)),
            lambda candidate, end: F.when(
                is_secret(candidate["value"]), to_span(candidate, end)
            ),
        )
        return F.when(F.exists(values, is_secret), F.array_compact(spans)).otherwise(
            F.array()
        )

    return let(F.regexp_extract_all(text, F.lit(rule.pattern), rule.group), build_spans)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans of secret values.

    Starts and ends are sorted independently, so gaps can be found by comparing consecutive pairs.
    """

    def merge_sorted(pairs: Column) -> Column:
        def has_gap_before(index: Column) -> Column:
            has_gap = F.get(pairs, index - 1)["end"] < F.get(pairs, index)["start"]
            return F.coalesce(has_gap, F.lit(True))

        return F.zip_with(
            F.filter(pairs, lambda _, index: has_gap_before(index)),
            F.filter(pairs, lambda _, index: has_gap_before(index + 1)),
            lambda first, last: span(first["start"], last["end"]),
        )

    starts = F.sort_array(spans["value_start"])
    ends = F.sort_array(spans["end"])
    return let(F.zip_with(starts, ends, span), merge_sorted)


def _steps(token: Column) -> Column:
    """Return the transition index for each character. Unknown characters map to state 0."""
    states = F.transform(
        F.split(token, ""), lambda char: F.instr(F.lit(ALPHABET), char)
    )
    return let(
        F.when(token != "", states).otherwise(F.array()),
        lambda arr: F.transform(
            indexes(arr),
            lambda index: F.coalesce(F.get(arr, index - 1), F.lit(0)) * _STATES
            + arr[index],
        ),
    )


def _log_probabilities(counts: list[float]) -> list[float]:
    totals = [
        sum(counts[start : start + _STATES]) for start in range(0, len(counts), _STATES)
    ]
    return [
        math.log(count / totals[index // _STATES]) for index, count in enumerate(counts)
    ]
