"""Toxicity scoring based on clauses matched by a weighted finite-state grammar."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, exp, expr, log1p, xxhash64

from stencilmart.llm.batches import apply_text_udf
from stencilmart.llm.lexicon import (
    ALL_LANGUAGES,
    Lexicon,
    tokenize_clauses,
    learn_insults,
    look_up_labels,
)
from stencilmart.llm.transducers import Label, Transducer, build_abuse_grammar
from stencilmart.llm.words import TokenizedTexts, byte_mask
from stencilmart.modeling.solvers import fit_logistic
from stencilmart.operators.joins import broadcast_if_few_rows
from stencilmart.sources.folders import ScratchFolder

_CLAUSE_DELIMITERS = b".!?;\n"
_MATCH_FIELDS = (
    "evidence double, clauses array<struct<start: int, end: int, weight: double>>"
)

# Scale up the evidence: the solver's regularization suits features that vary by much more than 1.
_FEATURE_SCALE = 10.0


def _count_words_before(words: TokenizedTexts, delimiters: bytes) -> np.ndarray:
    """Count the words that start before each occurrence of any of the ``delimiters``."""
    return np.searchsorted(
        words.starts, np.flatnonzero(byte_mask(words.data, delimiters))
    )


def match_clauses(
    texts: pa.Array, lexicon: Lexicon, grammar: Transducer
) -> list[tuple]:
    """Return each text's total weight and its abusive clauses as weighted word ranges.

    Only clauses containing an insult or a violence term can have a weight, so the rest are skipped.
    A negation before a comma, as in "No, you idiot", is a reply and does not negate what follows.
    """
    words = tokenize_clauses(texts)
    labels, confidences = look_up_labels(words, lexicon)
    before_comma = _count_words_before(words, b",")
    before_comma = before_comma[before_comma > 0] - 1
    labels[before_comma[labels[before_comma] == Label.NEGATION]] = Label.OTHER
    clause_bounds = np.append(0, _count_words_before(words, _CLAUSE_DELIMITERS))
    triggers = np.flatnonzero((labels == Label.INSULT) | (labels == Label.VIOLENCE))
    end_indices = np.unique(np.searchsorted(clause_bounds, triggers, "right"))
    starts = clause_bounds[end_indices - 1]
    stops = clause_bounds[end_indices]
    text_indices = np.searchsorted(words.bounds, starts, "right") - 1
    matches: list[list[tuple]] = [[] for _ in range(len(texts))]
    for start, stop, text_idx in zip(starts, stops, text_indices):
        weight = grammar.weigh(
            labels[start:stop].tolist(), confidences[start:stop].tolist()
        )
        if weight > 0:
            matches[text_idx].append(
                (start - words.bounds[text_idx], stop - words.bounds[text_idx], weight)
            )
    return [(sum(clause[2] for clause in clauses), clauses) for clauses in matches]


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon for the grammar and a logistic curve that maps ``log(1 + evidence)`` to a score.

    The default, unfitted model supports English, German, French and Spanish. It rejects texts with
    one targeted insult or threat, or two untargeted insults.
    """

    lexicon: Lexicon = field(default_factory=lambda: ALL_LANGUAGES)
    intercept: float = -4.0
    slope: float = 5.0

    def fit(
        self, docs: DataFrame, labels: DataFrame, max_examples: int = 40_000
    ) -> ToxicityModel:
        """Learn additional insults in any language and fit the curve on labelled documents.

        ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Other values are ignored, and conflicting
        labels resolve to 1. At most ``max_examples`` documents are sampled by a hash of their id.
        The curve is updated only if the evidence is positively associated with the toxic label.
        """
        valid_labels = labels.where("toxic IN (0, 1)").join(
            docs.select("doc_id"), "doc_id", "left_semi"
        )
        doc_labels = valid_labels.groupBy("doc_id").agg(
            expr("int(max(toxic)) AS toxic")
        )
        sample = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
        with ScratchFolder(docs.sparkSession, "examples") as scratch:
            sample = broadcast_if_few_rows(scratch.store(sample))
            examples = (
                docs.select("doc_id", "text")
                .join(sample, "doc_id")
                .select("text", "toxic")
            )
            model = replace(self, lexicon=learn_insults(examples, self.lexicon))
            log_evidence = F.round(log1p(model._matches("text")["evidence"]), 2).alias(
                "level"
            )
            level_counts = (
                examples.groupBy(log_evidence).agg(count("*"), F.sum("toxic")).collect()
            )
        levels, trials, positives = (
            np.array(sorted(level_counts), float).reshape(-1, 3).T
        )
        coefficients = fit_logistic(_FEATURE_SCALE * levels[:, None], trials, positives)
        if coefficients is None or coefficients[1] <= 0:
            return model
        return replace(
            model, intercept=coefficients[0], slope=_FEATURE_SCALE * coefficients[1]
        )

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add a toxicity ``score`` from 0 to 1 and the ``clauses`` that contributed to it.

        The score depends only on the text, so identical texts score the same. Texts are never
        truncated. Null and empty texts have no clauses and get the minimum score. No shuffle is
        required. Each input row, including duplicates, produces one output row with its other
        columns unchanged, including nulls. Existing columns with the output names are overwritten.
        """
        matches = self._matches(text_column)
        return docs.withColumns(
            {"score": self._curve(matches), "clauses": matches["clauses"]}
        )

    def keep_clean(
        self, docs: DataFrame, threshold: float = 0.5, text_column: str = "text"
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, without adding columns."""
        return docs.where(self._curve(self._matches(text_column)) < threshold)

    def _matches(self, text_column: str) -> Column:
        lexicon = dict(self.lexicon)
        grammar = build_abuse_grammar()
        return apply_text_udf(
            lambda texts: match_clauses(texts, lexicon, grammar),
            _MATCH_FIELDS,
            text_column,
        )

    def _curve(self, matches: Column) -> Column:
        return 1 / (1 + exp(-self.intercept - self.slope * log1p(matches["evidence"])))
