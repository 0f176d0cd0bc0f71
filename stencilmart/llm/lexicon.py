"""Lexicons for the abuse detection grammar, and learning of new insults from labeled texts.

An entry is either a whole word or a stem ending in ``*``, which matches any longer word by prefix.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, count_if, desc, expr

from stencilmart.llm.batches import iter_byte_batches, apply_text_udf
from stencilmart.llm.transducers import Label
from stencilmart.llm.words import TokenizedTexts, split_words
from stencilmart.sources.folders import ScratchFolder

Lexicon = Mapping[str, tuple[int, float]]
"""Maps each entry to its label and a confidence between 0 and 1."""

# English words grouped by their role in an abusive clause.
_ENGLISH = {
    Label.INSULT: (
        "asshole bastard bitch clown clowns creep cretin disgusting dumb dumbass fool fools idiot "
        "idiotic idiots imbecile jerk loser losers moron moronic morons pathetic scum scumbag "
        "stupid trash vermin worthless"
    ),
    Label.INTENSIFIER: "absolute bloody complete damn fucking total utter",
    Label.VIOLENCE: "beat burn destroy hurt kill murder punch shoot slap stab strangle torture",
    Label.INTENT: "going gonna i'll shall should we'll will",
    Label.TARGET: "ya you you're your yours yourself yourselves",
    Label.NEGATION: "ain't aren't don't isn't neither never nobody nor not wasn't won't wouldn't",
    Label.CONTRAST: "but however just yet",
    Label.REPORT: "alleged called calls claimed claims quoted reported said says shouted wrote",
}

# German, French and Spanish equivalents. Insults and targets that are common words in another
# of the four languages, such as "con" and "du", are excluded.
_GERMAN = {
    Label.INSULT: (
        "abschaum arschloch blöd blöde blöder depp dreckskerl dumm dumme dummer dummkopf ekelhaft "
        "erbärmlich idioten mistkerl schlampe schwachkopf trottel versager vollidiot wertlos "
        "widerlich"
    ),
    Label.INTENSIFIER: "totaler verdammte verdammter",
    Label.VIOLENCE: "erschießen erstechen erwürgen foltern töte töten umbringen verprügeln",
    Label.INTENT: "werde werden",
    Label.TARGET: "bist dein deine seid",
    Label.VICTIM: "dich dir euch",
    Label.NEGATION: "kein keine keinen nicht nie niemals niemand",
    Label.CONTRAST: "aber sondern",
    Label.REPORT: "behauptete nannte sagte sagten schrie schrieb",
}
_FRENCH = {
    Label.INSULT: (
        "abruti abrutie abrutis connard connasse crétin crétine crétins débile dégoûtant idiote "
        "imbécile imbéciles minable minables ordure pathétique salaud salope stupide stupides"
    ),
    Label.INTENSIFIER: "foutu putain",
    Label.VIOLENCE: "égorger étrangler frapper poignarder tabasser torturer tue tuer tuerai",
    Label.INTENT: "allons vais",
    Label.TARGET: "t'es toi tu êtes",
    Label.VICTIM: "te vous",
    Label.NEGATION: "aucun jamais ni pas",
    Label.CONTRAST: "mais",
    Label.REPORT: "crié disait dit écrit prétend traité",
}
_SPANISH = {
    Label.INSULT: (
        "asquerosa asqueroso basura cabrón cretino escoria estúpida estúpido estúpidos gilipollas "
        "idiota idiotas imbécil inútil patética patético payaso pendejo perdedor tonta tonto"
    ),
    Label.INTENSIFIER: "maldita maldito",
    Label.VIOLENCE: "apuñalar estrangular golpear matar mataré mato torturar",
    Label.INTENT: "vamos voy",
    Label.TARGET: "eres sois tú usted ustedes",
    Label.VICTIM: "te",
    Label.NEGATION: "jamás nadie ni no nunca",
    Label.CONTRAST: "pero sino",
    Label.REPORT: "dijeron dijo escribió gritó llamó",
}


def _build_lexicon(*languages: Mapping[Label, str]) -> Lexicon:
    word_groups = (group for language in languages for group in language.items())
    return {
        word: (int(label), 1.0)
        for label, words in word_groups
        for word in words.split()
    }


ENGLISH = _build_lexicon(_ENGLISH)
ALL_LANGUAGES = _build_lexicon(_ENGLISH, _GERMAN, _FRENCH, _SPANISH)

_SEPARATORS = bytes(
    code for code in range(128) if not chr(code).isalnum() and chr(code) != "'"
)
_EDGE_PUNCTUATION = "'‘“”„«»‹›¡¿…–— "
_STEM_LENGTHS = range(3, 9)

# Maximum candidates collected per ranking pass. Bounds memory use without affecting the result.
_NOMINEES = 2_000

_MIN_PRECISION = 0.5
_MIN_GAIN = 7.0

# Weight of a toxic text that already contains 0, 1, 2 or 3+ of the selected insults.
_INSULT_COUNT_DISCOUNTS = np.array([1.0, 0.5, 0.25, 0.0])


def tokenize_clauses(texts: pa.Array) -> TokenizedTexts:
    """Tokenize and lowercase texts for lexicon lookup."""
    return split_words(texts, _SEPARATORS, lower=True)


def _iter_word_forms(words: TokenizedTexts) -> Iterator[pa.Array]:
    """Yield the entries that could match each distinct word: stems, shortest first, then the word."""
    normalized = pc.utf8_lower(
        words.vocabulary.cast(pa.large_string()).cast(pa.string())
    )
    normalized = pc.utf8_trim(
        pc.replace_substring(normalized, "’", "'"), _EDGE_PUNCTUATION
    )
    lengths = pc.utf8_length(normalized)
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(normalized, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater(lengths, length), stems, None)
    yield normalized


def look_up_labels(
    words: TokenizedTexts, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's label and confidence from the most specific matching entry."""
    entries = pa.array(list(lexicon), pa.string())
    best_match_ids = np.full(len(words.vocabulary), -1)
    for forms in _iter_word_forms(words):
        entry_ids = pc.index_in(forms, entries).fill_null(-1).to_numpy()
        best_match_ids = np.where(entry_ids < 0, best_match_ids, entry_ids)
    labels, confidences = zip(*lexicon.values(), (Label.OTHER, 1.0))
    best_match_ids = best_match_ids[words.ids]
    return (
        np.array(labels, np.int8)[best_match_ids],
        np.array(confidences)[best_match_ids],
    )


def _get_text_entry_pairs(
    words: TokenizedTexts, vocab_entry_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text, entry) index pairs, given each vocabulary word's entry index or -1."""
    entry_ids = vocab_entry_ids[words.ids]
    pairs = np.sort((words.texts().astype(np.int64) << 32 | entry_ids)[entry_ids >= 0])
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs.astype(np.int32)


def _count_entries(
    insults: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the texts containing each entry per batch: total, toxic, and insult-discounted toxic.

    Entries that are a prefix of any of the ``insults`` cannot be selected and are filtered out.
    """
    insult_entries = pa.array(insults, pa.string())
    insult_prefixes = pa.array(
        {word[:end] for word in insults for end in range(len(word) + 1)}, pa.string()
    )
    for batch in batches:
        for chunk in iter_byte_batches(batch["text"]):
            words = tokenize_clauses(batch["text"][chunk])
            toxic = batch["toxic"][chunk].to_numpy()
            all_forms = list(_iter_word_forms(words))
            insult_counts = np.zeros(len(toxic), np.int64)
            for forms in all_forms:
                vocab_entry_ids = (
                    pc.index_in(forms, insult_entries).fill_null(-1).to_numpy()
                )
                insult_counts += np.bincount(
                    _get_text_entry_pairs(words, vocab_entry_ids)[0],
                    minlength=len(toxic),
                )
            weights = toxic * _INSULT_COUNT_DISCOUNTS.take(insult_counts, mode="clip")
            for forms in map(pc.dictionary_encode, all_forms):
                text_ids, entry_ids = _get_text_entry_pairs(
                    words, forms.indices.fill_null(-1).to_numpy()
                )
                num_entries = len(forms.dictionary)
                counts = {
                    "entry": forms.dictionary,
                    "texts": np.bincount(entry_ids, minlength=num_entries),
                    "toxic": np.bincount(
                        entry_ids[toxic[text_ids] > 0], minlength=num_entries
                    ),
                    "unexplained": np.bincount(
                        entry_ids, weights[text_ids], num_entries
                    ).astype(float),
                }
                is_excluded = pc.is_in(
                    pc.utf8_rtrim(forms.dictionary, "*"), insult_prefixes
                )
                yield pa.record_batch(counts).filter(pc.invert(is_excluded))


def _rank_candidates(
    examples_df: DataFrame, insults: list[str], min_precision: float, base_rate: float
) -> list[Row]:
    """Rank all entries by marginal gain given the current ``insults`` and collect the top ones."""

    def compute_gain(toxic_counts: pa.Array, clean_counts: pa.Array) -> pa.Array:
        return pa.array(
            _log_likelihood_gain(
                toxic_counts.to_numpy(), clean_counts.to_numpy(), base_rate
            )
        )

    schema = "entry string, texts bigint, toxic bigint, unexplained double"
    counts_df = examples_df.mapInArrow(partial(_count_entries, insults), schema)
    totals_df = (
        counts_df.groupBy("entry").sum(*counts_df.columns[1:]).toDF(*counts_df.columns)
    )
    candidates_df = totals_df.where(f"toxic > 1 AND toxic >= {min_precision} * texts")
    candidates_df = candidates_df.withColumn("clean", expr("texts - toxic"))
    gains_df = candidates_df.withColumn(
        "gain", arrow_udf(compute_gain, "double")("unexplained", "clean")
    )
    sort_keys = (
        desc("gain"),
        expr("length(trim(TRAILING '*' FROM entry))").desc(),
        "entry",
    )
    return (
        gains_df.where(col("gain") >= _MIN_GAIN)
        .orderBy(*sort_keys)
        .limit(_NOMINEES)
        .collect()
    )


def _find_entry_occurrences(
    texts_df: DataFrame, entries: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a (text, entry) index pair for each entry found in each text, as parallel arrays."""

    def match_entries(batch: pa.Array) -> list[tuple]:
        words = tokenize_clauses(batch)
        matches = [([],) for _ in range(len(batch))]
        for forms in _iter_word_forms(words):
            vocab_entry_ids = (
                pc.index_in(forms, pa.array(entries, pa.string()))
                .fill_null(-1)
                .to_numpy()
            )
            for text_id, entry_id in zip(
                *_get_text_entry_pairs(words, vocab_entry_ids)
            ):
                matches[text_id][0].append(entry_id)
        return matches

    entry_lists = texts_df.select(
        apply_text_udf(match_entries, "entries array<int>", "text")["entries"]
    ).toArrow()[0]
    return (
        pc.list_parent_indices(entry_lists).to_numpy(),
        pc.list_flatten(entry_lists).to_numpy(),
    )


def _log_likelihood_gain(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Compute each entry's log-likelihood gain from fitting a toxicity rate above the base rate.

    The gain is zero for entries that occur mostly in clean texts.
    """
    rate = np.clip(
        toxic_counts / np.maximum(toxic_counts + clean_counts, 1), base_rate, 1 - 1e-9
    )
    gain = toxic_counts * np.log(rate / base_rate) + clean_counts * np.log(
        (1 - rate) / (1 - base_rate)
    )
    return gain * (toxic_counts >= clean_counts)


def _select_entries(
    toxic_df: DataFrame, candidates: list[Row], insults: list[str], base_rate: float
) -> Lexicon:
    """Greedily select ranked candidates until an entry outside the list could have a higher gain.

    Gains only decrease as insults are added, so the last candidate's initial gain bounds the rest.
    """
    counts = {row.entry: (row.toxic, row.clean, row.unexplained) for row in candidates}
    entries = sorted(
        {*counts, *insults}, key=lambda entry: (-len(entry.rstrip("*")), entry)
    )
    text_ids, entry_ids = _find_entry_occurrences(toxic_df, entries)
    toxic_counts, clean_counts, discounted_counts = np.array(
        [counts.get(entry, (0, 0, 0)) for entry in entries]
    ).T
    insult_counts = np.zeros(text_ids.max() + 1, np.int64)
    is_eligible = np.ones(len(entries), bool)
    threshold = (_MIN_GAIN, -len(entries))
    if len(candidates) == _NOMINEES:
        last_id = entries.index(candidates[-1].entry)
        threshold = (
            _log_likelihood_gain(discounted_counts, clean_counts, base_rate)[last_id],
            -last_id,
        )

    def mark_selected(selected: str) -> None:
        insult_counts[text_ids[entry_ids == entries.index(selected)]] += 1
        is_eligible[:] &= [
            not selected.startswith(entry.rstrip("*")) for entry in entries
        ]

    for entry in insults:
        mark_selected(entry)
    learned = {}
    while is_eligible.any():
        weights = _INSULT_COUNT_DISCOUNTS.take(insult_counts[text_ids], mode="clip")
        gains = (
            _log_likelihood_gain(
                np.bincount(entry_ids, weights, len(entries)), clean_counts, base_rate
            )
            * is_eligible
        )
        best_id = np.argmax(gains)
        if (gains[best_id], -best_id) < threshold:
            break
        precision = toxic_counts[best_id] / (
            toxic_counts[best_id] + clean_counts[best_id] + 1
        )
        learned[entries[best_id]] = (int(Label.INSULT), float(precision**2))
        mark_selected(entries[best_id])
    return learned


def learn_insults(examples_df: DataFrame, base_lexicon: Lexicon) -> Lexicon:
    """Extend a lexicon from a bounded sample of rows with ``text`` and ``toxic`` (0 or 1).

    Texts are deduplicated and labeled toxic if any duplicate is. Entries are selected greedily by
    the toxic texts they explain, and a text is down-weighted for each insult it already contains.
    This excludes the harmless words of a heavily duplicated toxic text. The remaining entries are
    re-ranked until none reaches the minimum gain. An entry's confidence increases with its
    precision, the fraction of texts containing it that are toxic.
    """
    with ScratchFolder(examples_df.sparkSession, "distinct_examples") as scratch:
        examples_df = scratch.store(
            examples_df.groupBy("text").agg(F.max("toxic").alias("toxic"))
        )
        num_texts, num_toxic = examples_df.agg(
            count("*"), count_if(col("toxic") == 1)
        ).first()
        if not 0 < num_toxic < num_texts:
            return base_lexicon
        toxic_df = examples_df.where("toxic = 1")
        insults = [
            entry for entry, (label, _) in base_lexicon.items() if label == Label.INSULT
        ]
        num_unmatched = num_toxic - len(
            np.unique(_find_entry_occurrences(toxic_df, insults)[0])
        )
        base_rate = (num_unmatched + 1) / (num_unmatched + num_texts - num_toxic + 2)
        learned, min_precision = {}, max(_MIN_PRECISION, num_toxic / num_texts)
        while candidates := _rank_candidates(
            examples_df, [*insults, *learned], min_precision, base_rate
        ):
            learned |= _select_entries(
                toxic_df, candidates, [*insults, *learned], base_rate
            )
            if len(candidates) < _NOMINEES:
                break
    return {**learned, **base_lexicon}
