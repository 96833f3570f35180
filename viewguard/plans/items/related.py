"""Find related items that are viewed by the same devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from viewguard.functions.fields import clean_device_id
from viewguard.functions.predicates import present
from viewguard.operators.joins import lookup_join
from viewguard.operators.ordering import with_row_number, top_n_per_group
from viewguard.operators.partitions import compute_num_partitions
from viewguard.plans.blocklist.filters import exclude_blocklisted
from viewguard.storage.scratch import materialize

MIN_SHARED_DEVICES = 2
# A device with more items than this is a hot key; its items are salted into buckets of about
# this size.
ITEMS_PER_LANE = 512
PAIRS_LISTED_PER_TASK = 12_000_000
PAIRS_COUNTED_PER_TASK = 1_500_000


def find_related_items(
    views: DataFrame, blocklist: DataFrame, size: int = 10
) -> DataFrame:
    """Return the top ``size`` related items for each item, ranked by exact audience similarity.

    An audience is the set of valid devices that viewed the item from non-blocklisted IPs, and
    ``similarity`` is the Jaccard index of two audiences that share at least two devices.
    """
    device_views = views.select("item_id", "user_ip", clean_device_id().alias("device"))
    device_views = exclude_blocklisted(
        device_views.filter(present("item_id", "user_ip", "device")), blocklist
    )
    links = materialize(
        device_views.select("item_id", "device").distinct(), "audiences"
    )
    item_codes, id_bits = _encode_item_ids(links)
    links = materialize(
        lookup_join(links, item_codes, "item_id").select("device", "item"), "audiences"
    )

    item = col("item")
    other = col("other")
    shared_devices = col("shared_devices")
    symmetric_pairs = array(
        struct(item, other), struct(other.alias("item"), item.alias("other"))
    )
    union_size = shiftright(item, id_bits) + shiftright(other, id_bits) - shared_devices
    scored_pairs = _find_cooccurring_pairs(links).select(
        inline(symmetric_pairs), shared_devices
    )
    scored_pairs = scored_pairs.withColumn("similarity", shared_devices / union_size)
    order_by = [
        desc("similarity"),
        shared_devices.desc(),
        other.bitwiseAND(2**id_bits - 1),
    ]
    top_pairs = materialize(
        top_n_per_group(scored_pairs, ["item"], order_by, size), "related-items"
    )
    return (
        lookup_join(top_pairs, item_codes.toDF("other_item_id", "other"), "other")
        .join(item_codes, "item")
        .select("item_id", "place", "other_item_id", "shared_devices", "similarity")
    )


def _encode_item_ids(links: DataFrame) -> tuple[DataFrame, int]:
    """Encode each ``item_id`` with enough devices to form a pair as a unique integer ``item``.

    Return the mapping and ``id_bits``. The low ``id_bits`` bits hold the ID's position in sorted
    order, and the high bits hold the audience size. Codes therefore increase with popularity, and
    pairs can be scored and ranked from their codes alone.
    """
    audience_sizes = (
        links.groupBy("item_id").count().filter(col("count") >= MIN_SHARED_DEVICES)
    )
    items = with_row_number(audience_sizes.orderBy("item_id"), "number")
    id_bits = items.count().bit_length()
    item_code = col("count") * 2**id_bits + col("number")
    return items.select("item_id", item_code.alias("item")), id_bits


def _find_cooccurring_pairs(links: DataFrame) -> DataFrame:
    """Return the pairs with ``item`` < ``other`` and at least ``MIN_SHARED_DEVICES`` in common.

    Most pairs share only one device and are never shuffled or stored as rows. Instead, each
    device-item link emits an array of that device's more popular items. The arrays are partitioned
    by item, then exploded, counted and filtered within each task.

    A qualifying pair still shares a device if any one device is excluded. Pair generation
    therefore skips each item's largest hot device (``busiest``), whose contribution is joined back
    afterwards. This stops a scraper that viewed the whole catalog from generating every pair.
    """
    spark = links.sparkSession
    item_count = col("breadth")
    devices = materialize(
        links.groupBy("device").agg(count("*").alias("breadth")), "breadths"
    )
    hot_devices = materialize(devices.filter(item_count > ITEMS_PER_LANE), "breadths")
    links = lookup_join(links, hot_devices, "device", "left")
    hot_links = materialize(links.filter(item_count.isNotNull()), "broad-audiences")
    busiest_devices = hot_links.groupBy("item").agg(
        max_by("device", struct("breadth", "device")).alias("busiest")
    )
    target_links = hot_links.join(busiest_devices, "item").filter("device != busiest")

    pair_estimates = devices.filter(item_count <= ITEMS_PER_LANE).select(
        (item_count * item_count / 2).alias("pairs")
    )
    total_pairs = (
        pair_estimates.union(target_links.select(item_count / 2))
        .agg(F.sum("pairs"))
        .first()[0]
        or 0
    )
    num_list_partitions = compute_num_partitions(
        spark, total_pairs, PAIRS_LISTED_PER_TASK
    )
    pair_counts = materialize(
        _build_partner_lists(links.filter(item_count.isNull()), num_list_partitions)
        .union(
            _build_salted_partner_lists(target_links, hot_links, num_list_partitions)
        )
        .repartition(
            compute_num_partitions(spark, total_pairs, PAIRS_COUNTED_PER_TASK), "item"
        )
        .join(busiest_devices, "item", "left")
        .select("item", explode("others").alias("other"), "busiest")
        .groupBy("item", "other", "busiest")
        .count()
        .filter(col("count") + present("busiest").cast("int") >= MIN_SHARED_DEVICES),
        "item-pairs",
    )

    hot_link_lookup = hot_links.select("device", "item", lit(1)).toDF(
        "busiest", "other", "also"
    )
    shared_devices = col("count") + coalesce("also", lit(0))
    return (
        lookup_join(
            pair_counts.filter(present("busiest")),
            hot_link_lookup,
            ["busiest", "other"],
            "left",
        )
        .unionByName(pair_counts.filter(~present("busiest")), allowMissingColumns=True)
        .filter(shared_devices >= MIN_SHARED_DEVICES)
        .select("item", "other", shared_devices.alias("shared_devices"))
    )


def _build_partner_lists(links: DataFrame, num_partitions: int) -> DataFrame:
    """For each device and ``item``, list the device's items with higher codes as ``others``.

    A device's highest-coded item produces no row.
    """
    last_index = F.size("items") - 1
    return (
        links.repartition(num_partitions, "device")
        .groupBy("device")
        .agg(sort_array(collect_list("item")).alias("items"))
        .select(
            "items", posexplode(F.slice("items", 1, last_index)).alias("index", "item")
        )
        .select("item", F.slice("items", col("index") + 2, last_index).alias("others"))
    )


def _build_salted_partner_lists(
    target_links: DataFrame, links: DataFrame, num_partitions: int
) -> DataFrame:
    """Build the lists of :func:`_build_partner_lists` in chunks, for hot devices' ``target_links``.

    A device's items are salted into buckets. Each bucket is joined with all of the device's
    buckets, which spreads the work across tasks.
    """
    num_buckets = ceil(col("breadth") / ITEMS_PER_LANE)
    salt = pmod(xxhash64("item"), num_buckets).alias("lane")
    replicated_buckets = (
        links.groupBy("device", "breadth", salt)
        .agg(collect_list("item").alias("items"))
        .join(target_links.select("device").distinct(), "device", "left_semi")
        .select(
            "device", "items", explode(sequence(lit(0), num_buckets - 1)).alias("lane")
        )
    )
    return (
        target_links.select("device", "item", salt)
        .repartition(num_partitions, "device", "lane")
        .join(replicated_buckets.hint("merge"), ["device", "lane"])
        .select(
            "item", F.filter("items", lambda other: other > col("item")).alias("others")
        )
    )
