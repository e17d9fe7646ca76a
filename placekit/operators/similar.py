"""Names and address texts that differ by typos or by a few words.

Both searches compare only what shares a key that true matches can't avoid sharing, so no pair is
lost and no group is compared as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placekit.operators.reports import normalized_street_names
from placekit.sources.versioned import materialize, new_run_folder


def _segments(name: str, length: str, shifts: dict[int, tuple[int, ...]]) -> list[Column]:
    """Thirds of a name of ``length`` characters as (length, third, characters), read from ``name`` at shifted places."""
    keys = []
    for third, moves in shifts.items():
        start = f"{third} * ({length} div 3) + greatest(0, {third} - 3 + {length} % 3) + 1"
        size = f"({length} div 3 + if({third} >= 3 - {length} % 3, 1, 0))"
        for move in moves:
            at = f"({start} + {move})"
            keys.append(F.expr(
                f"if({length} > 0 AND {at} > 0 AND {at} + {size} <= length({name}) + 1,"
                f" named_struct('length', {length}, 'third', {third}, 'part', substring({name}, {at}, {size})), NULL)"
            ))
    return keys


def misspelled_streets(streets: DataFrame) -> DataFrame:
    """Pairs of streets of one town whose names are one or two typos apart and have the same digits.

    Of a name cut into thirds, two typos leave one third as it is, and only a little out of place.
    Names of one town are compared if one has a third of the other at such a place.
    """
    names = normalized_street_names(streets).select("street_code", "town_code", F.col("canonical_name").alias("name"))
    names = names.where("town_code IS NOT NULL AND name != ''")
    distinct = names.select("town_code", "name", F.regexp_replace("name", "[^0-9]", "").alias("digits")).distinct()
    own = _segments("name", "length(name)", {third: (0,) for third in range(3)})
    # How far a third may have moved in a name that is 0, 1 or 2 characters longer.
    moved = ({0: (0,), 1: (-1, 0, 1), 2: (0,)}, {0: (0,), 1: (0, 1), 2: (1,)}, {0: (0,), 1: (1,), 2: (2,)})
    sought = [key for longer, shifts in enumerate(moved) for key in _segments("name", f"(length(name) - {longer})", shifts)]
    shorter = distinct.select("town_code", "digits", F.col("name").alias("other"), F.explode(F.array(*own)).alias("key"))
    longer = distinct.select("town_code", "digits", "name", F.explode(F.array_compact(F.array(*sought))).alias("key"))
    typos = F.levenshtein("name", "other", 2)
    near = (
        longer.join(shorter, ["town_code", "digits", "key"])
        .where("length(name) > length(other) OR name > other")
        .withColumn("typos", typos).where("typos BETWEEN 1 AND 2")
        .select("town_code", "name", "other", "typos").distinct()
    )
    a = names.select(F.col("street_code").alias("a"), "town_code", "name")
    b = names.select(F.col("street_code").alias("b"), "town_code", F.col("name").alias("other"))
    pairs = near.join(a, ["town_code", "name"]).join(b, ["town_code", "other"])
    first = F.col("a") < F.col("b")
    return pairs.select(
        F.least("a", "b").alias("street_a"), F.greatest("a", "b").alias("street_b"), "town_code",
        F.when(first, F.col("name")).otherwise(F.col("other")).alias("name_a"),
        F.when(first, F.col("other")).otherwise(F.col("name")).alias("name_b"), "typos",
    )


def words(text: str) -> Column:
    """The distinct words of a text: runs of letters and decimal digits, lower-cased."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1)), F.lower))


def _common_words(texts: DataFrame) -> DataFrame:
    """(word, n) of the words that more than one in 1000 texts has: at most 1000 for each word of an average text."""
    counts = texts.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(1000 * F.col("n") > texts.agg(F.count("*")).scalar())


def _word_pairs(texts: DataFrame, name: str, common: DataFrame, min_similarity: float) -> DataFrame:
    """(name, key): each text with hashed pairs of its rarest words, of which similar texts share one."""
    split = texts.select(name, F.explode("words").alias("word")).join(F.broadcast(common), "word", "left")
    ranked = split.groupBy(name).agg(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word"))).alias("ranked"))
    # Two texts that share s words share the two rarest of these among all but s - 2 words of each.
    must_share = F.ceil(F.lit(min_similarity) * F.size("ranked") - 1e-9)
    rare = F.slice("ranked.word", F.lit(1), (F.size("ranked") - must_share + 2).cast("int"))
    pairs = F.expr("flatten(transform(rare, (a, i) -> transform(slice(rare, i + 2, size(rare)), b -> xxhash64(a, b))))")
    return ranked.select(name, rare.alias("rare")).select(name, F.explode(pairs).alias("key"))


def _word_sets(texts: DataFrame, name: str, min_similarity: float, whole: str, less: str) -> DataFrame:
    """(name, key): each text with its hashed words, and with these less one word where that is still similar enough.

    Of two texts that differ by a single word, the longer one's key ``less`` is the other's key ``whole``.
    """
    n = F.size("words")
    without_one = F.transform("words", lambda word: F.xxhash64(F.lit(less), F.array_remove("words", word)))
    keys = F.concat(
        F.array(F.xxhash64(F.lit("same"), "words")),
        F.when(n / (n + 1) >= min_similarity, F.array(F.xxhash64(F.lit(whole), "words"))).otherwise(F.array()),
        F.when((n - 1) / n >= min_similarity, without_one).otherwise(F.array()),
    )
    return texts.select(name, F.explode(keys).alias("key"))


def similar_address_texts(missed: DataFrame, catalog: DataFrame, min_similarity: float = 0.9) -> DataFrame:
    """(query, catalog_query, address_code, similarity) of missed texts and catalogue texts that share most words.

    ``missed`` holds (query), ``catalog`` (query, address_code). The similarity of two texts is the
    share of their words that both have; it must be above a half.

    Short texts can differ by one word at most, so they meet by all their words, however common each
    of these is. Only texts long enough to differ by more are sought by their rarest words.
    """
    if not 0.5 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0.5 and at most 1")
    spark = catalog.sparkSession
    folder = new_run_folder(spark, "similar")
    catalog = catalog.where("query IS NOT NULL").groupBy(F.col("query").alias("catalog_query")).agg(F.min("address_code").alias("address_code"))
    catalog = catalog.withColumn("words", F.array_sort(words("catalog_query"))).where("size(words) > 0")
    # Keys are many, so they go with a number in place of the text.
    catalog = materialize(spark, catalog.withColumn("id", F.monotonically_increasing_id()), f"{folder}/catalog")
    missed = missed.where("query IS NOT NULL").select("query").distinct()
    missed = missed.withColumn("words", F.array_sort(words("query"))).where("size(words) > 0")
    missed = materialize(spark, missed.withColumn("missed_id", F.monotonically_increasing_id()), f"{folder}/missed")

    ours = _word_sets(missed, "missed_id", min_similarity, "longer", "shorter")
    theirs = _word_sets(catalog, "id", min_similarity, "shorter", "longer")
    # Texts that share s words and differ by two or more have a similarity of at most s / (s + 2).
    long = F.size("words") * (1 - min_similarity) + 1e-9 >= 2 * min_similarity
    common = _common_words(catalog.where(long))
    ours = ours.unionByName(_word_pairs(missed.where(long), "missed_id", common, min_similarity))
    theirs = theirs.unionByName(_word_pairs(catalog.where(long), "id", common, min_similarity))

    pairs = ours.join(theirs, "key").select("missed_id", "id").distinct()
    # Words are taken from the texts again, as they would double what is sent.
    pairs = pairs.join(missed.select("missed_id", "query"), "missed_id").join(catalog.select("id", "catalog_query", "address_code"), "id")
    pairs = pairs.withColumns({"ours": words("query"), "theirs": words("catalog_query")})
    similarity = F.size(F.array_intersect("ours", "theirs")) / F.size(F.array_union("ours", "theirs"))
    return pairs.select("query", "catalog_query", "address_code", similarity.alias("similarity")).where(F.col("similarity") >= min_similarity)
