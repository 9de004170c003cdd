"""License detection: MinHash LSH over sliding windows finds candidate templates, and shingle containment verifies them.

Only built-in Spark functions are used, and full texts are never shuffled: windows are hashed and looked up
map-side, and only the words around a band collision are passed downstream.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    element_at,
    explode,
    expr,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    size,
    struct,
    when,
    xxhash64,
)

from ledgercast.functions.keys import quoted
from ledgercast.llm.license_templates import (
    CATEGORIES,
    NAME,
    RESERVATION,
    TEMPLATES,
    LicenseTemplate,
)

# Broadcast threshold for the estimated size of template shingles and signatures; above it, Spark picks the join strategy.
MAX_BROADCAST_BYTES = 128 << 20
# A rights-reserved notice is treated as part of the copyright line of a license that starts within this many words.
RIGHTS_RESERVED_MAX_DISTANCE = 100
# Matches are compared within cells of this many words, so collected arrays do not grow with document length.
CELL_WORDS = 1_024

_TEMPLATE_FIELDS = ("license", "category", "kind", "extent")


@dataclass(frozen=True)
class ScanSettings:
    """Scan with windows of ``window`` shingles, starting every ``stride``. The shortest notices have three words."""

    shingle_words: int = 3
    window: int = 8
    stride: int = 6
    min_containment: float = 0.8
    max_miss: float = 0.001

    def __post_init__(self) -> None:
        if (
            not 1 <= self.stride <= self.window
            or self.window < 2
            or not 0 < self.min_containment <= 1
        ):
            raise ValueError(
                "Windows must cover every shingle, and the containment must be a positive share"
            )

    @property
    def band_collision(self) -> float:
        """Lower bound on the probability that a single band detects a template contained in a text.

        For a template with t shingles, m of them shared with the text, take one window per shared shingle. The
        union of these windows and the template has at most ``m * window + t - m`` shingles, and the band collides
        if a shared shingle has the minimum hash.
        """
        containment = self.min_containment
        return containment / (containment * self.window + 1 - containment)

    @property
    def bands(self) -> int:
        """Number of single-row MinHash bands needed to keep the false-negative rate below ``max_miss``."""
        return math.ceil(math.log(self.max_miss) / math.log(1 - self.band_collision))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    settings: ScanSettings = ScanSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, sorted ``licenses``, most restrictive ``category``, ``matches`` and ``mentions``.

    ``matches`` holds the best match per license, with its containment (the fraction of template shingles found
    close together in the text) and word range. Three kinds of match are suppressed: a match inside a better-fitting
    one, a license name inside the text of another license, and a rights-reserved notice inside or just before a
    license. A license with only suppressed matches is listed in ``mentions`` instead.

    Null and empty texts get no licenses and a null category. Each row is evaluated on its own text, even if its id is
    null or not unique, and duplicate rows are preserved. Texts are never truncated. Ties go to the longer match, then
    the earlier one. Other columns are ignored, and empty input produces empty output.
    """
    matches = _flag_applicable_matches(
        find_template_matches(docs, templates, settings, id_col, text_col)
    )
    rank_sql = "struct(applies, containment, end - start AS n_words, -start AS earliness, start, end, category)"
    best_matches = (
        matches.groupBy("document", "license")
        .agg(expr(f"max({rank_sql}) AS best"))
        .select("*", "best.*")
    )
    categories = lit(list(CATEGORIES))
    max_category_rank = F.max(
        when(col("applies"), array_position(categories, col("category")))
    )
    findings = best_matches.groupBy("document").agg(
        element_at(categories, max_category_rank.cast("int")).alias("category"),
        expr(
            "sort_array(collect_list(IF(applies, struct(license, containment, start, end), NULL))) AS matches"
        ),
        expr("sort_array(collect_list(IF(applies, NULL, license))) AS mentions"),
    )
    return (
        docs.select(_document_key(id_col, text_col))
        .join(findings, "document", "left")
        .withColumns(
            {name: coalesce(name, array()) for name in ("matches", "mentions")}
        )
        .withColumn("licenses", col("matches.license"))
        .selectExpr(
            f"document.id AS {quoted(id_col)}",
            "licenses",
            "category",
            "matches",
            "mentions",
        )
    )


def find_template_matches(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    settings: ScanSettings = ScanSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return every verified match with its ``document``, template fields, ``containment``, ``start`` and ``end``.

    The ``fit`` column is the number of matched template shingles minus the number of unmatched ones.
    """
    doc_words = docs.select(_document_key(id_col, text_col), _split_words(text_col))
    _validate_templates(templates, settings)
    field_arrays = (
        lit([getattr(template, name) for template in templates]).alias(name)
        for name in LicenseTemplate._fields
    )
    template_words = (
        doc_words.sparkSession.range(1, numPartitions=1)
        .select(posexplode(arrays_zip(*field_arrays)).alias("template", "fields"))
        .select("template", "fields.*")
        .select("template", *_TEMPLATE_FIELDS, _split_words("text"))
    )
    estimated_bytes = sum(
        10 * len(template.text) + 50 * settings.bands for template in templates
    )
    maybe_broadcast = (
        broadcast if estimated_bytes <= MAX_BROADCAST_BYTES else lambda df: df
    )
    signatures = (
        _with_shingle_hashes(template_words, settings)
        .select("template", "hashes", _explode_bands(settings))
        .selectExpr(
            "template",
            f"greatest(size(hashes), {settings.window}) AS reach",
            f"{_band_key_sql(f'array_min(transform(hashes, h -> {_permuted_hash_sql("h")}))')} AS band_key",
        )
    )
    window_hashes = (
        _permuted_hash_sql(f"hashes[least(at + {offset}, size(hashes) - 1)]")
        for offset in range(settings.window)
    )
    window_starts_sql = (
        f"IF(size(hashes) > 0, sequence(0, size(hashes) - 1, {settings.stride}), NULL)"
    )
    collisions = (
        _with_shingle_hashes(doc_words, settings)
        .withColumn("at", explode(expr(window_starts_sql)))
        .select("*", _explode_bands(settings))
        .withColumn(
            "band_key",
            expr(_band_key_sql(f"least({', '.join(window_hashes)}, 4294967295L)")),
        )
        .join(maybe_broadcast(signatures), "band_key")
    )
    # Deduplicate nearby collisions into one candidate region, wide enough to hold the template around any of them.
    candidate_regions = (
        collisions.withColumn(
            "first_word", expr("greatest(0, at - at % reach - 2 * reach)")
        )
        .selectExpr(
            "document",
            "template",
            "first_word",
            f"slice(words, first_word + 1, 5 * reach + {settings.window + settings.shingle_words}) AS words",
        )
        .distinct()
    )
    template_shingles = template_words.select(
        "template", *_TEMPLATE_FIELDS, _shingles(settings).alias("in_order")
    )

    def alignment_offset_sql(quartile: int) -> str:
        anchor_sql = f"shared[size(shared) * {quartile} DIV 4]"
        return f"array_position(shingles, {anchor_sql}) - array_position(in_order, {anchor_sql})"

    # Adjacent licenses share phrases, so clamp each end of a match to the template's bounds, aligned on a nearby shingle.
    start_sql = (
        f"greatest(array_position(shingles, shared[0]) - 1, {alignment_offset_sql(1)})"
    )
    end_sql = f"least(array_position(shingles, element_at(shared, -1)), {alignment_offset_sql(3)} + size(in_order))"
    return (
        candidate_regions.withColumn("shingles", _shingles(settings))
        .join(
            maybe_broadcast(
                template_shingles.withColumn("wanted", array_distinct("in_order"))
            ),
            "template",
        )
        .withColumn("shared", array_intersect("shingles", "wanted"))
        .withColumn("containment", size("shared") / size("wanted"))
        .where(col("containment") >= settings.min_containment)
        .selectExpr(
            "document",
            *_TEMPLATE_FIELDS,
            "containment",
            "2 * size(shared) - size(wanted) AS fit",
            f"first_word + {start_sql} AS start",
            f"first_word + {end_sql} + {settings.shingle_words - 1} AS end",
        )
    )


def _flag_applicable_matches(matches: DataFrame) -> DataFrame:
    """Deduplicate matches and add an ``applies`` flag, evaluating each match in the cell containing its midpoint."""
    spans = matches.withColumns(
        {
            "middle": expr("(start + end) DIV 2"),
            "reach": expr("greatest(end, start + extent)"),
        }
    )
    cells_sql = f"sequence(greatest(0, start - {RIGHTS_RESERVED_MAX_DISTANCE}) DIV {CELL_WORDS}, reach DIV {CELL_WORDS})"
    is_suppressed_sql = f"""exists(nearby, other ->
        other.fit > own.fit AND own.middle >= other.start AND own.middle < other.end
        OR own.kind = '{NAME}' AND own.middle >= other.end AND own.middle < other.reach
        OR own.kind = '{RESERVATION}' AND other.kind != '{RESERVATION}'
           AND own.middle >= other.start - {RIGHTS_RESERVED_MAX_DISTANCE} AND own.middle < other.reach)"""
    return (
        spans.withColumn("cell", explode(expr(cells_sql)))
        .groupBy("document", "cell")
        .agg(collect_set(struct(*spans.drop("document").columns)).alias("nearby"))
        .withColumn("own", explode("nearby"))
        .where(f"own.middle DIV {CELL_WORDS} = cell")
        .selectExpr("document", "own.*", f"NOT {is_suppressed_sql} AS applies")
    )


def _document_key(id_col: str, text_col: str) -> Column:
    return struct(
        col(quoted(id_col)).alias("id"), xxhash64(quoted(text_col)).alias("content")
    ).alias("document")


def _validate_templates(
    templates: Sequence[LicenseTemplate], settings: ScanSettings
) -> None:
    for template in templates:
        if len(re.findall(r"[^\W_]+", template.text)) < settings.shingle_words:
            raise ValueError(
                f"A template of {template.license} has fewer than {settings.shingle_words} words"
            )
        if template.category not in CATEGORIES:
            raise ValueError(
                f"The category of {template.license} is not one of {CATEGORIES}"
            )


def _split_words(text_col: str) -> Column:
    return regexp_extract_all(lower(quoted(text_col)), lit(r"[\p{L}\p{N}]+"), 0).alias(
        "words"
    )


def _map_shingles(call_prefix: str, settings: ScanSettings) -> Column:
    """Apply a SQL function to the words of each shingle. ``call_prefix`` is the start of the call, e.g. ``hash(``."""
    width = settings.shingle_words
    call_sql = (
        f"{call_prefix}{', '.join(f'words[i + {offset}]' for offset in range(width))})"
    )
    return expr(
        f"IF(size(words) >= {width}, transform(sequence(0, size(words) - {width}), i -> {call_sql}), array())"
    )


def _shingles(settings: ScanSettings) -> Column:
    return _map_shingles("concat_ws(' ', ", settings)


def _with_shingle_hashes(df: DataFrame, settings: ScanSettings) -> DataFrame:
    return df.withColumn("hashes", _map_shingles("hash(", settings))


def _explode_bands(settings: ScanSettings) -> Column:
    """Generate one row per band, with the odd multiplier that band uses to permute the 32-bit shingle hashes."""
    seeds = random.Random(0).sample(range(1 << 28, 1 << 30), settings.bands)
    return expr(
        f"explode(array({', '.join(f'{2 * seed + 1}L' for seed in seeds)})) AS multiplier"
    )


def _permuted_hash_sql(shingle_hash: str) -> str:
    return f"(({shingle_hash} * multiplier) & 4294967295L)"


def _band_key_sql(min_hash: str) -> str:
    return f"shiftleft(multiplier, 32) | {min_hash}"
