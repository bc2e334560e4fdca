"""Identity resolution for customer accounts.

Accounts are linked through shared blocking keys instead of pairwise comparison, so the cost stays
linear: a placeholder phone number on a million accounts produces only a million edges.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.columns import constant_map
from martwright.functions.text import strip
from martwright.operators.graph import connected_components, edges_by_shared_key
from martwright.operators.relational import skew_join
from martwright.operators.star import dim_customer
from martwright.settings import UNKNOWN
from martwright.workspace import materialize

_MIN_PHONE_DIGITS = 7

# Weight of an attribute value shared by only two records. A match requires a total of at least 1.
MATCH_WEIGHTS = {
    "phone": 2.0,
    "address": 2.0,
    "email": 1.2,
    "mailbox": 0.8,
    "city": 0.25,
}

# Ignored when comparing addresses, since they may be spelled out, abbreviated or omitted.
STREET_SUFFIXES = (
    "street st avenue ave road rd drive dr lane ln court ct boulevard blvd".split()
)


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Group accounts that are transitively linked by email address or phone number.

    `group_id` is the lowest customer ID in the group. Unlinked accounts form singleton groups.
    """
    accounts = materialize(
        customers.select("customer_id", _contact_keys().alias("keys"))
    )
    node_keys = accounts.select(
        F.col("customer_id").alias("node"), F.explode("keys").alias("key")
    )
    members = connected_components(edges_by_shared_key(node_keys)).toDF(
        "customer_id", "group_id"
    )
    grouped = accounts.join(members, "customer_id", "left").select(
        "customer_id", F.coalesce("group_id", "customer_id").alias("group_id")
    )
    return skew_join(grouped, _group_sizes(members), "group_id").fillna(
        {"group_size": 1}
    )


def find_fuzzy_matches(customers: DataFrame) -> DataFrame:
    """Return accounts that are likely duplicates of an account with a lower ID.

    Two records match if their names are equal after deleting at most one letter from each, and
    the `MATCH_WEIGHTS` of their shared attributes sum to at least 1. This tolerates one deletion,
    insertion, substitution or transposition; first and last names may also be swapped. Except for
    city, each weight is divided by log2 of the number of distinct records with that value. A rare
    phone number is therefore sufficient, as is an email local part plus a city, but a placeholder
    is not. Matching is transitive, so it finds accounts whose attributes all changed gradually.

    `customers` contains all versions of the cleaned rows. `matched_id` is the lowest ID in the
    group, and `name_distance` is the edit distance between the two accounts' first-ingested names.
    """
    members = connected_components(_fuzzy_name_edges(customers)).toDF(
        "customer_id", "group_id"
    )
    names = materialize(dim_customer(customers).select("customer_id", "full_name"))
    identities = names.toDF("group_id", "matched_name").join(
        _group_sizes(members), "group_id"
    )
    return skew_join(members.join(names, "customer_id"), identities, "group_id").select(
        "customer_id",
        "full_name",
        F.col("group_id").alias("matched_id"),
        "matched_name",
        F.levenshtein("full_name", "matched_name").alias("name_distance"),
        "group_size",
    )


def _weighted_shared_attributes(customers: DataFrame) -> DataFrame:
    """Collect each named record's weighted attributes shared with other accounts as `details`."""
    first = _normalize_letters(F.col("first_name"))
    last = _normalize_letters(F.col("last_name"))
    attributes = _match_attributes()
    records = customers.select(
        F.col("customer_id").alias("node"),
        first.alias("first"),
        last.alias("last"),
        *[value.alias(name) for name, value in attributes.items()],
    )
    record_keys = ["node", "first", "last", "content"]
    unpivoted = materialize(
        records.withColumn("content", F.xxhash64("first", "last", *attributes)).unpivot(
            record_keys, list(attributes), "kind", "value"
        )
    ).filter("first != '' AND last != '' AND value IS NOT NULL")

    frequency_penalty = F.log2(F.greatest(F.count_distinct("content"), F.lit(2)))
    frequency_penalty = F.when(F.col("kind") == "city", 1).otherwise(frequency_penalty)
    weights = unpivoted.groupBy("kind", "value").agg(
        (constant_map(MATCH_WEIGHTS)[F.col("kind")] / frequency_penalty).alias(
            "weight"
        ),
        (F.min("node") < F.max("node")).alias("is_shared"),
    )
    shared_attributes = F.sort_array(F.collect_set(F.struct("kind", "value", "weight")))
    weighted = skew_join(
        unpivoted, weights.filter("is_shared"), ["kind", "value"], "inner"
    )
    return weighted.groupBy(*record_keys).agg(shared_attributes.alias("details"))


def _blocking_keys(attributes: Column) -> Column:
    """Return the minimal attribute subsets that meet the match threshold, as JSON strings.

    Two records meet the threshold iff they share such a subset, which avoids pairwise comparison.
    """

    def select_subset(mask: Column) -> Column:
        return F.filter(attributes, lambda _, index: F.bit_get(mask, index) == 1)

    def is_minimal_match(subset: Column) -> Column:
        total = F.aggregate(
            subset["weight"], F.lit(0.0), lambda acc, weight: acc + weight
        )
        return (total >= 1) & (total - F.array_min(subset["weight"]) <= 1)

    masks = F.sequence(F.lit(1), (2 ** F.array_size(attributes) - 1).cast("int"))
    subsets = F.transform(masks, select_subset)
    return F.transform(
        F.filter(subsets, is_minimal_match), lambda subset: F.to_json(subset)
    )


def _fuzzy_name_edges(customers: DataFrame) -> DataFrame:
    """Build edges between accounts with a shared blocking key and an exact or fuzzy name match.

    Deletion variants are generated once per spelling, and only for blocks with multiple spellings.
    """
    exact_keys = materialize(
        _weighted_shared_attributes(customers)
        .withColumn("contact", F.explode(_blocking_keys(F.col("details"))))
        .selectExpr("node", "struct(contact, first, last) AS key")
    )

    spellings = (
        exact_keys.groupBy("key")
        .agg(F.min("node").alias("node"))
        .select("node", "key.*")
    )
    multi_name_blocks = spellings.groupBy("contact").count().filter("count > 1")
    name_permutations = F.array(F.concat("first", "last"), F.concat("last", "first"))
    deletion_variant = F.overlay("name", F.lit(""), "gap", 1)
    fuzzy_keys = materialize(
        skew_join(spellings, multi_name_blocks, "contact", "left_semi")
        .withColumn("name", F.explode(name_permutations))
        .withColumn("gap", F.explode(F.sequence(F.lit(1), F.length("name") + 1)))
        .select(
            "node",
            F.unhex(F.md5(F.concat_ws(" ", deletion_variant, "contact"))).alias("key"),
        )
    )
    return edges_by_shared_key(exact_keys).union(edges_by_shared_key(fuzzy_keys))


def _group_sizes(members: DataFrame) -> DataFrame:
    return members.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))


def _contact_keys() -> Column:
    return F.array_compact(F.array(_normalized_email(), _normalized_phone()))


def _normalized_email() -> Column:
    email = F.lower(strip(F.col("email")))
    return F.when(email.contains("@"), email)


def _normalized_phone() -> Column:
    digits = F.regexp_replace("phone", "[^0-9]", "")
    return F.when(F.length(digits) >= _MIN_PHONE_DIGITS, digits)


def _match_attributes() -> dict[str, Column]:
    """Return a normalized column for each attribute in `MATCH_WEIGHTS`, null where unknown."""
    strip_pattern = rf"\b(?:{'|'.join(STREET_SUFFIXES)})\b|[^\p{{L}}\p{{N}}]"
    street = F.regexp_replace(F.lower("street"), strip_pattern, "")
    city = _normalize_letters(F.col("city"))
    return {
        "phone": _normalized_phone(),
        "address": F.when(~street.isin("", UNKNOWN), F.concat_ws("/", street, city)),
        "email": _normalized_email(),
        "mailbox": F.substring_index(_normalized_email(), "@", 1),
        "city": F.when(~city.isin("", UNKNOWN), city),
    }


def _normalize_letters(text: Column) -> Column:
    return F.regexp_replace(F.lower(text), r"\P{L}", "")
