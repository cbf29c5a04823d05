"""Find likely duplicate accounts by fuzzy matching email addresses on edit distance."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.edit_distance import find_similar_texts
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import top_rows_per_key
from tillhouse.plans.accounts.snapshot import deciding_changes, is_delete
from tillhouse.runtime.scratch import ScratchTable
from tillhouse.sources.tables import read_table


def lookalike_accounts(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Find each live account's most likely duplicate by mailbox (local part) edit distance.

    Addresses are lowercased, and those without exactly one ``@`` between a mailbox and a domain
    are excluded. Ties are broken by matching domain, then by smallest id. Each edit distance is
    searched only for accounts with no closer match, which keeps clusters of similar names cheap.
    """
    updates = read_table(spark, data_dir, "account_updates")
    accounts = ScratchTable(_parse_email_addresses(updates), "addresses").rows
    ids_by_address = _two_smallest_ids(accounts, ["mailbox", "domain"], "at_address")
    ids_by_mailbox = _two_smallest_ids(accounts, ["mailbox"], "at_mailbox")

    candidates = lookup_join(accounts, ids_by_address, ["mailbox", "domain"])
    candidates = lookup_join(
        candidates, ids_by_mailbox, ["mailbox"], keys_from=accounts
    )
    other_ids = F.array_remove(
        F.concat("at_address", "at_mailbox"), F.col("account_id")
    )
    exact_matches = candidates.select(
        *accounts.columns, F.get(other_ids, 0).alias("match_id")
    )
    results_by_distance = [ScratchTable(exact_matches, "matches")]
    for distance in range(1, max_edits + 1):
        unmatched = (
            results_by_distance[-1]
            .rows.filter(F.col("match_id").isNull())
            .drop("match_id")
        )
        best_match_id = F.coalesce(
            F.min(F.get("at_address", 0)), F.min(F.get("at_mailbox", 0))
        )
        matches = (
            find_similar_texts(
                unmatched.select("mailbox"), ids_by_mailbox.select("mailbox"), distance
            )
            .join(unmatched.withColumnRenamed("mailbox", "probe"), "probe")
            .withColumnRenamed("target", "mailbox")
            .join(ids_by_mailbox, "mailbox")
            .join(ids_by_address, ["mailbox", "domain"], "left")
            .groupBy("account_id")
            .agg(best_match_id.alias("match_id"))
        )
        results_by_distance.append(
            ScratchTable(unmatched.join(matches, "account_id", "left"), "matches")
        )

    is_matched = F.col("match_id").isNotNull()
    final_results = [
        result.rows.filter(is_matched | (distance == max_edits)).select(
            "account_id",
            "match_id",
            F.when(is_matched, distance).alias("edit_distance"),
        )
        for distance, result in enumerate(results_by_distance)
    ]
    return reduce(DataFrame.union, final_results)


def _parse_email_addresses(updates: DataFrame) -> DataFrame:
    changes = updates.select(
        "account_id", "changed_ts", "change_id", "change_type", "email"
    )
    address = F.lower(F.trim("email"))
    mailbox, domain = (F.substring_index(address, "@", side) for side in (1, -1))
    valid_accounts = deciding_changes(changes).filter(
        ~is_delete() & address.rlike(r"\A[^@]+@[^@]+\z")
    )
    return valid_accounts.select(
        "account_id", mailbox.alias("mailbox"), domain.alias("domain")
    )


def _two_smallest_ids(
    accounts: DataFrame, key_cols: list[str], output_col: str
) -> DataFrame:
    """Return the two smallest ids per key, enough to find the smallest excluding a self-match."""
    top_two = top_rows_per_key(accounts, key_cols, [F.col("account_id")], 2, "place")
    ids_by_key = top_two.groupBy(key_cols).agg(
        F.sort_array(F.collect_list("account_id")).alias(output_col)
    )
    return ScratchTable(ids_by_key, "owners").rows
