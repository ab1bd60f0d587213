"""Licence detection by matching SHA-256 digests of normalized text."""

from __future__ import annotations

import json
from collections.abc import Iterable
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    from_json,
    inline,
    isnotnull,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    transform,
    when,
)

from roadpulse.llm import license_texts
from roadpulse.llm.frames import select_id_and_text, with_join_hint, sanitize_utf8
from roadpulse.runtime import checkpoint

# Equivalent spellings, mapped to their canonical form.
_SPELLING_VARIANTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "licencing": "licensing",
    "offence": "offense",
    "organisation": "organization",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

# Equivalent phrases, matched after spaces are removed and allowing a line break between any two
# words. The last pattern strips the copyright holder's name, which varies between BSD licences.
_PHRASE_VARIANTS = {
    r"copyright(\n?)owner": "copyright$1holder",
    r"modify\n?and\n?or\n?distribute": "modifyanddistribute",
    r"neither\n?the\n?name\n?of(?s:.{1,100}?)nor\n?the\n?names": "neitherthenameofnorthenames",
}

# Line prefixes that are not part of the licence: copyright notices and list markers. "Copyright"
# must be followed by a year or symbol, because wrapped licence text can also start with that word.
_LINE_PREFIX = r"""(?mxd) ^ [^\p{L}\p{N}\n©(]*+ (?:
      (?: copyright \h*+ (?: \(c\) | [©<\[] | \d{4} ) | © | \(c\) \h*+ (?: \d{4} | copyright ) )
      .*? (?= \b (?: licen[sc]ed | released | distributed ) \h under \b | $ )
      (?: [^\p{L}\p{N}]*+ all \h rights \h reserved )?
    | \(? (?: \d{1,2} | [a-z] | [ivx]{2,4} ) [.)] (?= \h++ [\p{L}"'] )
)"""


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return each document's `digest`, full-text match (`license`) and all matches (`licenses`).

    Texts are normalized, hashed and joined to the digests of `catalogue` (`license`, `text`), which
    defaults to `builtin_licenses`. Matching is exact, so an extra clause makes a different licence.
    Each paragraph and line is also looked up separately to detect notices embedded in other text;
    `licenses` is the sorted list of all matches. If catalogue entries share a digest, the name that
    sorts first is used.

    The result has one row per `doc_id`, including null. For duplicate ids, matches are merged and
    the minimum digest is returned. Null and empty texts get the digest of the empty string and no
    licence. Texts are hashed without truncation. Empty input produces an empty result. Other
    columns are ignored, regardless of name.
    """
    catalogue = builtin_licenses(docs.sparkSession) if catalogue is None else catalogue
    entries = catalogue.select(
        "license", _remove_newlines(normalize_lines(sanitize_utf8())).alias("text")
    )
    lookup = entries.filter("text != ''").groupBy(sha2("text", 256).alias("digest"))
    lookup = with_join_hint(checkpoint(lookup.agg(F.min("license").alias("license"))))

    normalized = select_id_and_text(docs).select(
        "doc_id", normalize_lines(col("text")).alias("lines")
    )
    parts = concat(array("lines"), split("lines", "\n\n+"), split("lines", "\n"))
    passages = normalized.select(
        "doc_id", posexplode(array_distinct(parts)).alias("n", "part")
    )
    is_full_text = col("n") == 0
    digests = passages.select(
        "doc_id", "n", sha2(_remove_newlines(col("part")), 256).alias("digest")
    )
    matched = digests.join(lookup, "digest", "left").filter(
        is_full_text | isnotnull("license")
    )
    return matched.groupBy("doc_id").agg(
        F.min(when(is_full_text, col("digest"))).alias("digest"),
        F.min(when(is_full_text, col("license"))).alias("license"),
        sort_array(collect_set("license")).alias("licenses"),
    )


def normalize_lines(text: Column) -> Column:
    """Normalize each line to lowercase letters and digits with canonical spelling.

    Removes copyright notices, list markers, comment markers, punctuation, spaces and the copyright
    holder's name in a non-endorsement clause.
    """
    stripped = regexp_replace(lower(coalesce(text, lit(""))), _LINE_PREFIX, "")
    tokens = regexp_extract_all(stripped, lit(r"[\p{L}\p{N}]++|[&\n]"), 0)
    spelling_map = map_from_arrays(
        lit(list(_SPELLING_VARIANTS)), lit(list(_SPELLING_VARIANTS.values()))
    )
    canonical_tokens = transform(
        tokens,
        lambda token: when(
            token.isin(*_SPELLING_VARIANTS), spelling_map[token]
        ).otherwise(token),
    )
    normalized = concat_ws("", canonical_tokens)
    for pattern, replacement in _PHRASE_VARIANTS.items():
        normalized = regexp_replace(normalized, pattern, replacement)
    return normalized


def builtin_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue: texts and headers, with and without titles, plus notices."""
    names = license_texts.license_names()
    texts = license_texts.TEXTS
    titled_texts = [
        (spdx_id, f"{article}{name}\n{texts[spdx_id]}")
        for (spdx_id, name), article in product(names, ("", "The "))
        if spdx_id in texts
    ]
    phrases = product(
        license_texts.NOTICE_SUBJECTS,
        license_texts.NOTICE_VERBS,
        license_texts.NOTICE_CONNECTORS,
    )
    prefixes = lit([*map(" ".join, phrases), *license_texts.NOTICE_LABELS])
    notices = transform(prefixes, lambda prefix: concat_ws(" ", prefix, "text"))
    return _create_catalogue(spark, [*texts.items(), *titled_texts]).union(
        _create_catalogue(spark, names).select("license", explode(notices))
    )


def read_licenses(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalogue from a directory with one text file per licence, such as `MIT.txt`."""
    files = spark.read.text(directory, wholetext=True)
    name = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files.select(name.alias("license"), col("value").alias("text"))


def _create_catalogue(
    spark: SparkSession, entries: Iterable[tuple[str, str]]
) -> DataFrame:
    records = json.dumps(
        [{"license": spdx_id, "text": text} for spdx_id, text in entries]
    )
    parsed = from_json(lit(records), "array<struct<license string, text string>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


def _remove_newlines(lines: Column) -> Column:
    return replace(lines, lit("\n"))
