"""Logins that follow renamed people, as the event log shows them.

Logins are unique, so an account can take a login only if its holder gives it up.  Renames
therefore wait for each other in chains and rings: a ring is a swap and goes through, and a
chain goes through unless it ends at an account that keeps its login.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions.text import exact_id_key, non_empty
from pluvio.session import materialize


def current_logins(events: DataFrame) -> DataFrame:
    """Per account id seen in the log, the username of its newest event (new_login) and that event (seen)."""
    named = events.where(F.col("createdat").isNotNull() & non_empty(F.col("username")))
    newest = F.max(F.struct("createdat", "event_id", "username")).alias("newest")
    return (
        named.select(exact_id_key(F.col("userid")).alias("id"), "createdat", F.col("id").alias("event_id"), "username")
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(newest)
        .select("id", F.col("newest.username").alias("new_login"), F.struct("newest.createdat", "newest.event_id").alias("seen"))
    )


def _held_up(waiting: DataFrame, stuck: DataFrame) -> DataFrame:
    """Ids that wait, directly or through others, for an id in ``stuck``, and those ids.

    ``waiting`` has one ``holder`` for each ``id``.  Every pass doubles the distance that one
    step covers, so a chain of a million renames takes twenty passes.
    """
    while True:
        ahead = stuck.select(F.col("id").alias("holder"))
        more = materialize(waiting.join(ahead, "holder", "left_semi").select("id").join(stuck, "id", "left_anti"), "held-up")
        if more.isEmpty():
            return stuck
        stuck = stuck.union(more)
        further = waiting.select(F.col("id").alias("holder"), F.col("holder").alias("next"))
        waiting = materialize(waiting.join(further, "holder").select("id", F.col("next").alias("holder")), "waiting")


def planned_renames(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Accounts whose current login differs from the stored one: id, login, new_login and reason.

    ``reason`` is null where the rename can be done.  It is ``used_by_newer`` where another
    account used the new login later, and ``login_kept`` where the account that holds the new
    login keeps it.
    """
    stored = accounts.select("id", "login")
    seen = materialize(stored.join(current_logins(events), "id"), "current-logins")
    entitled = seen.groupBy("new_login").agg(F.max(F.struct("seen", "id"))["id"].alias("id")).select("id", F.lit(True).alias("entitled"))
    changed = materialize(seen.where(~F.col("login").eqNullSafe(F.col("new_login"))).join(entitled, "id", "left").drop("seen"), "changed-logins")
    moving = changed.where("entitled").select("id", "new_login")
    holders = stored.select(F.col("id").alias("holder"), F.col("login").alias("new_login"))
    waiting = materialize(moving.join(holders, "new_login").select("id", "holder"), "waiting")
    keeps = waiting.join(moving.select(F.col("id").alias("holder")), "holder", "left_anti").select("id")
    stuck = _held_up(waiting, materialize(keeps, "held-up")).withColumn("stuck", F.lit(True))
    reason = F.when(F.col("entitled").isNull(), "used_by_newer").when(F.col("stuck"), "login_kept")
    return changed.join(stuck, "id", "left").select("id", "login", "new_login", reason.alias("reason"))


def renamed_accounts(accounts: DataFrame, renames: DataFrame, only_changed: bool = False) -> DataFrame:
    """``accounts`` after all :func:`planned_renames` that can be done, which take effect together.

    A renamed account that was marked missing (404) loses its status, to be looked up again.
    With ``only_changed``, accounts that keep their login are left out.
    """
    done = renames.where("reason IS NULL").select("id", "new_login")
    found_again = F.col("new_login").isNotNull() & (F.col("statuscode") == 404)
    changes = {
        "login": F.coalesce("new_login", "login"),
        "statuscode": F.when(~F.coalesce(found_again, F.lit(False)), F.col("statuscode")),
    }
    return accounts.join(done, "id", "inner" if only_changed else "left").select(*(changes.get(c, F.col(c)).alias(c) for c in accounts.columns))
