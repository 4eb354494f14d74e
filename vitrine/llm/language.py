"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

Each language has a suffix automaton built from a labelled reference text. A document is parsed into
its longest matching phrases against each automaton. A phrase costs the bits needed to encode an
offset into the reference text plus one byte, which compensates for differing reference lengths.
The language with the lowest cost is predicted.

Null texts and texts without letters are labelled ``und`` with score 0, as are all texts if no
language was learned. Ties are broken by labelled document count (descending), then by name.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.json import constant
from vitrine.llm.arrays import Texts
from vitrine.llm.corpus import map_texts
from vitrine.llm.suffix_automaton import Lanes, build_edges

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# Below this average phrase length, a text is effectively matching only single letters.
_MIN_PHRASE_BYTES = 2.0

_EXCERPT_BYTES = 512
_SLICE_BYTES = 2**22
_SPACE = ord(" ")
_LETTERS_ONLY = np.array(
    [b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256)], "u1"
)


@dataclass(frozen=True)
class Language:
    """A language's name, reference text length and suffix automaton."""

    name: str
    specimen_bytes: int
    edges: np.ndarray


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier over the given languages. Ties go to the language listed first."""

    languages: tuple[Language, ...]

    def identify(self, text: Column) -> Column:
        """Return a struct of ``lang_pred``, ``score``, ``bits_per_byte`` and ``rejected``.

        The score, from 0 to 1, is the predicted language's per-byte likelihood normalised over all
        languages. A text is rejected if it has no letters, or if at least one language was learned
        and the text resembles none of them.
        """
        schema = (
            "lang_pred string, score double, bits_per_byte double, rejected boolean"
        )
        return map_texts(self._identify, schema, text, _SLICE_BYTES)

    def _identify(self, batch: pa.Array) -> dict:
        has_no_letters = ~np.array(
            pc.match_substring_regex(batch, r"\p{L}").fill_null(False)
        )
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(batch),
                "score": np.zeros(len(batch)),
                "bits_per_byte": [None] * len(batch),
                "rejected": has_no_letters,
            }
        texts = _normalise_letters(batch)
        lanes = Lanes.of(texts)
        lengths = np.diff(texts.offsets)
        phrase_counts = np.array(
            [lanes.count_phrases(language.edges) for language in self.languages]
        )
        phrase_bits = (
            np.log2([[language.specimen_bytes] for language in self.languages]) + 8
        )
        entropy = phrase_counts * phrase_bits / lengths
        names = np.array([language.name for language in self.languages], object)
        min_entropy = entropy.min(axis=0)
        return {
            "lang_pred": np.where(
                has_no_letters, UNDETERMINED, names[entropy.argmin(axis=0)]
            ),
            "score": np.where(
                has_no_letters, 0.0, 1 / np.exp2(min_entropy - entropy).sum(axis=0)
            ),
            "bits_per_byte": pa.array(min_entropy, mask=has_no_letters),
            "rejected": has_no_letters
            | (phrase_counts.min(axis=0) * _MIN_PHRASE_BYTES > lengths),
        }


def learn_languages(
    docs: DataFrame, documents_per_language: int = 300, max_reference_bytes: int = 2**16
) -> LanguageIdentifier:
    """Train an identifier on every non-null ``lang`` that has a ``text`` containing letters.

    Each language's reference text is up to ``max_reference_bytes`` of distinct excerpts from at
    most ``documents_per_language`` documents. Both documents and excerpts are sampled by text hash.
    """
    labelled = docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    text_hash = F.xxhash64("text")
    language_counts = labelled.groupBy("lang").agg(
        F.count("*").alias("rows"), F.approx_count_distinct(text_hash)
    )
    ranked = language_counts.orderBy(F.desc("rows"), "lang").take(MAX_LANGUAGES + 1)
    if len(ranked) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")

    def build_automaton(sample: pa.Table) -> pa.Table:
        texts = _normalise_letters(pc.unique(sample["text"]).sort()).data.tobytes()
        excerpts = {
            texts[i : i + _EXCERPT_BYTES] for i in range(0, len(texts), _EXCERPT_BYTES)
        }
        reference = b"".join(sorted(excerpts, key=xxhash.xxh3_64_intdigest))[
            :max_reference_bytes
        ]
        edges = build_edges(reference).tobytes()
        return pa.table(
            {"lang": sample["lang"][:1], "size": [len(reference)], "edges": [edges]}
        )

    # Pre-sample during the scan to about twice the target count, regardless of language size.
    fractions = {
        name: 2 * documents_per_language / max(num_texts, 1)
        for name, _, num_texts in ranked
    }
    fraction = constant(fractions, "map<string, double>")[F.col("lang")]
    candidates = labelled.filter(text_hash / 2.0**64 + 0.5 <= fraction).distinct()
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy(text_hash))
    sample = candidates.withColumn("place", row_number).filter(
        F.col("place") <= documents_per_language
    )
    automata = sample.groupBy("lang").applyInArrow(
        build_automaton, "lang string, size long, edges binary"
    )
    languages = {
        name: Language(name, size, np.frombuffer(edges, np.int32).reshape(-1, 3))
        for name, size, edges in automata.collect()
    }
    return LanguageIdentifier(
        tuple(languages[name] for name, *_ in ranked if name in languages)
    )


def drop_unidentified(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Drop rows whose ``text`` the identifier rejects, preserving all columns."""
    return docs.filter(~identifier.identify(F.col("text"))["rejected"])


def _normalise_letters(batch: pa.Array) -> Texts:
    """Lower-case and space-pad texts, collapsing each run of ASCII non-letters to one space."""
    lower = pc.utf8_lower(batch.fill_null("")).cast(pa.string())
    texts = Texts.of(pc.binary_join_element_wise("", lower, "", " "))
    data = _LETTERS_ONLY[texts.data]
    is_extra_space = np.append(False, (data[1:] == _SPACE) & (data[:-1] == _SPACE))
    is_extra_space[texts.offsets[:-1]] = False
    dropped_before = np.searchsorted(np.flatnonzero(is_extra_space), texts.offsets)
    return Texts(data[~is_extra_space], texts.offsets - dropped_before)
