"""I-Match fingerprints with randomized lexicons (Kołcz, Chowdhury and Alspector, 2004), in plain Spark SQL.

The primary lexicon contains terms with mid-range inverse document frequency (IDF): common terms are not
discriminative, and rare terms are often typos. A text's distinct lexicon terms are sorted and hashed.
Changing one term changes the hash, so this is repeated for several random subsets of the lexicon. The
subsets decrease in size, so the more two texts differ, the fewer of their hashes match.

A large cluster of near-duplicates makes all of its terms common. Texts with few primary terms are
therefore supplemented from a secondary lexicon of common terms, least frequent first.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearstay.functions.numbers import double
from nearstay.llm.corpus import deduplicate_by_key, materialize_with_size, stored
from nearstay.operators.joins import SizedDataFrame, skew_join, union_all

# Tokenize into distinct lowercase runs of letters, marks and digits. The result may include an empty string.
_TERMS = r"array_distinct(split(lower(coalesce(text, '')), '[^\\p{L}\\p{M}\\p{N}]+'))"

# After each tier of this many subsets, terms that appear in no later subset are pruned.
_SUBSETS_PER_TIER = 6

# Secondary terms are added until a text has this many terms and this fraction of its matches in both lexicons.
_MIN_TERMS = 5
_MIN_SHARE = 0.5


@dataclass(frozen=True)
class Lexicon:
    """An I-Match lexicon. Each `term` in the IDF band has a `subsets` bitmask, with bit i set if it is in subset i.

    Terms that are too common for the band are stored in `secondary`, along with their document `frequency`.
    """

    terms: SizedDataFrame
    secondary: SizedDataFrame
    subsets: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        idf_band: tuple[float, float] = (2.0, 8.0),
        num_subsets: int = 60,
        decay: float = 0.88,
        seed: int = 0,
    ) -> "Lexicon":
        """Build a lexicon of terms found in df > 1 of the N distinct texts, with ln(N / df) in `idf_band` (inclusive).

        Subset i includes each term with probability `decay**i`, so the first subset includes them all.
        Dissimilar texts can match only on subsets containing one or two of their terms, so the last
        subset must be that sparse even for long texts: by default it includes about 1 in 2,000 terms.
        The upper IDF bound keeps the lexicon from growing with the corpus.
        """
        if not 1 <= num_subsets <= 63:
            raise ValueError("There must be from 1 to 63 subsets.")
        subset_bit_exprs = (
            f"if(pmod(xxhash64({seed}L, {i}, term), {2**32}) < {round(decay**i * 2**32)}, {2**i}L, 0L)"
            for i in range(num_subsets)
        )
        min_idf, max_idf = map(double, idf_band)
        hashed_docs = docs.selectExpr(
            "unhex(sha2(coalesce(text, ''), 256)) AS digest", "text"
        )
        distinct_docs = deduplicate_by_key(hashed_docs, "digest", "digest")
        terms = stored(
            distinct_docs.selectExpr(f"explode({_TERMS}) AS term")
            .groupBy("term")
            .count()
            .selectExpr(
                "term",
                "count AS frequency",
                f"ln({distinct_docs.count()} / count) AS idf",
            )
            .filter(f"term != '' AND frequency > 1 AND idf <= {max_idf}")
            .selectExpr("*", f"{' + '.join(subset_bit_exprs)} AS subsets")
        )
        primary = terms.filter(f"idf >= {min_idf}").select("term", "subsets")
        secondary = terms.filter(f"idf < {min_idf}").select(
            "term", "subsets", "frequency"
        )
        return cls(
            materialize_with_size(primary),
            materialize_with_size(secondary),
            num_subsets,
        )

    def fingerprints(
        self, docs: DataFrame, keys: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return the keys, `text_sha256`, `n_terms` and `fingerprint` for each distinct (`keys`, text) pair.

        A fingerprint is a colon-separated list of hex hashes, one per subset, with an empty entry where the
        text has no terms in the subset. A text with no terms in either lexicon, such as a null or empty one,
        uses its digest for the first hash and so matches only exact duplicates. Null keys are treated like
        any other value. Input already partitioned by a subset of the keys is not reshuffled.
        """
        # Encode the digest as four bigints, since it is repeated on every term row and used as a grouping key.
        digest_cols = [f"digest_{i}" for i in range(4)]
        digest_exprs = (
            f"bigint(conv(substr(digest, {16 * i + 1}, 16), 16, -10)) AS digest_{i}"
            for i in range(4)
        )
        key_aliases = [f"key_{i}" for i in range(len(keys))]
        terms = (
            docs.select(
                *(F.col(key).alias(name) for key, name in zip(keys, key_aliases)),
                "text",
            )
            .selectExpr(*key_aliases, "text", "sha2(coalesce(text, ''), 256) AS digest")
            .selectExpr(*key_aliases, "text", *digest_exprs)
            .selectExpr(
                *key_aliases, *digest_cols, f"posexplode({_TERMS}) AS (place, term)"
            )
        )
        primary_agg = "collect_set(if(subsets IS NOT NULL AND frequency IS NULL, struct(term, subsets), null)) AS banded"
        secondary_agg = "collect_set(if(frequency IS NOT NULL, struct(frequency, term, subsets), null)) AS common"
        min_terms = f"greatest({_MIN_TERMS}, int(ceil({double(_MIN_SHARE)} * (size(banded) + size(common)))))"
        rarest_secondary = f"slice(sort_array(common), 1, {min_terms} - size(banded))"
        fallback_terms = f"transform({rarest_secondary}, each -> struct(each.term AS term, each.subsets AS subsets))"
        selected_terms = f"sort_array(if(size(banded) < {min_terms}, concat(banded, {fallback_terms}), banded)) AS found"
        sha256_expr = f"lower(concat({', '.join(f"lpad(hex({name}), 16, '0')" for name in digest_cols)})) AS text_sha256"
        terms_by_doc = (
            skew_join(terms, self._both(), ["term"], "left")
            .filter("subsets IS NOT NULL OR place = 0")
            .groupBy(*key_aliases, *digest_cols)
            .agg(F.expr(primary_agg), F.expr(secondary_agg))
            .selectExpr(*key_aliases, sha256_expr, selected_terms)
            .selectExpr(*key_aliases, "text_sha256", "size(found) AS n_terms", "found")
        )
        return self._hashed(terms_by_doc).toDF(
            *keys, "text_sha256", "n_terms", "fingerprint"
        )

    def _both(self) -> SizedDataFrame:
        """Union both lexicons. Primary terms get a null `frequency`, which adds less than a third to the row size."""
        combined_df = union_all([self.terms.rows, self.secondary.rows])
        return SizedDataFrame(
            combined_df, self.terms.size_bytes * 4 // 3 + self.secondary.size_bytes
        )

    def _hashed(self, df: DataFrame) -> DataFrame:
        """Replace the sorted terms in `found` with a fingerprint, pruning by tier so small subsets scan few terms."""
        passthrough_cols = df.drop("found").columns
        hash_cols = [f"hash_{i}" for i in range(self.subsets)]
        for tier in batched(range(self.subsets), _SUBSETS_PER_TIER):
            subset_terms = {
                i: f"filter(found, each -> each.subsets & {2**i}L > 0L).term"
                for i in tier
            }
            if 0 in subset_terms:
                subset_terms[0] = "if(n_terms = 0, array(text_sha256), found.term)"
            hash_exprs = (
                f"xxhash64({terms}) AS {hash_cols[i]}"
                for i, terms in subset_terms.items()
            )
            remaining_terms = f"filter(found, each -> each.subsets > {2 ** (tier[-1] + 1) - 1}L) AS found"
            df = df.selectExpr(
                *passthrough_cols, *hash_cols[: tier[0]], *hash_exprs, remaining_terms
            )
        hex_exprs = (
            f"if({name} = xxhash64(array_repeat('', 0)), '', hex({name}))"
            for name in hash_cols
        )
        return df.selectExpr(
            *passthrough_cols, f"lower(concat_ws(':', {', '.join(hex_exprs)}))"
        )


def fingerprint_similarity(left: str, right: str) -> str:
    """Return SQL for the fraction of subsets where two fingerprints match, ignoring subsets empty in both."""
    matches = f"zip_with(split({left}, ':'), split({right}, ':'), (a, b) -> if(a || b = '', null, a = b))"
    return f"size(filter({matches}, agrees -> agrees)) / size(array_compact({matches}))"
