"""Role-playing lookups against the code tables.

One organization table plays transacting branch, patron branch, item branch,
pickup branch and more; each role is a renamed projection so one report can
join it several times.  The code tables are small and fixed in size, so Spark's
size-checked broadcast (``spark.sql.autoBroadcastJoinThreshold``) sends them to
every task instead of shuffling the large side; were one to outgrow the
threshold, the planner falls back to a sort-merge join on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.sources.tables import LibraryTables


def org_role(t: LibraryTables, id_name: str, name_name: str | None = None,
             name_column: str = "name") -> DataFrame:
    """``(id_name, name_name)`` from organizations for one role."""
    cols = [F.col("organization_id").alias(id_name)]
    if name_name is not None:
        cols.append(F.col(name_column).alias(name_name))
    return t.organizations.select(*cols)


def join_org(df: DataFrame, t: LibraryTables, key: Column | str, id_name: str,
             name_name: str | None = None, name_column: str = "name",
             how: str = "inner") -> DataFrame:
    """Join ``df`` to one organization role on ``key`` (an id column of df)."""
    role = org_role(t, id_name, name_name, name_column)
    left_key = F.col(key) if isinstance(key, str) else key
    if isinstance(key, str) and key == id_name:
        return df.join(role, id_name, how)
    return df.join(role, left_key == role[id_name], how)


def branch_shelves(t: LibraryTables, description: str = "shelf_description") -> DataFrame:
    """Shelf descriptions keyed by ``(shelf_location_id, organization_id)``.

    Every branch numbers its shelves from one, so a shelf id is only
    meaningful together with the item's assigned branch.  Copies of a shelf row
    are collapsed so the join never multiplies items.
    """
    return (
        t.shelf_locations
        .select("shelf_location_id", F.col("organization_id").alias("_shelf_branch"),
                F.col("description").alias(description))
        .dropDuplicates(["shelf_location_id", "_shelf_branch"])
    )


def with_shelf(items: DataFrame, t: LibraryTables, how: str = "left",
               description: str = "shelf_description",
               branch_column: str = "assigned_branch_id") -> DataFrame:
    """Attach the branch-specific shelf description to items."""
    shelves = branch_shelves(t, description)
    cond = ((items["shelf_location_id"] == shelves["shelf_location_id"])
            & (items[branch_column] == shelves["_shelf_branch"]))
    return items.join(shelves, cond, how).drop(shelves["shelf_location_id"]).drop("_shelf_branch")


def branch_scope(df: DataFrame, t: LibraryTables, column: str,
                 branches: list[int] | None = None, level: int = 3) -> DataFrame:
    """Rows of ``df`` whose ``column`` names an organization in scope: the
    listed ids, or with no list every organization at ``level`` (branches).
    A semi-join against the small organization table."""
    scope = t.organizations
    if branches is None:
        scope = scope.where(F.col("organization_code_id") == level)
    else:
        scope = scope.where(F.col("organization_id").isin(sorted(set(branches))))
    scope = scope.select(F.col("organization_id").alias("_scope_id"))
    return df.join(scope, df[column] == scope["_scope_id"], "left_semi")


def named_codes(t: LibraryTables, code_type: str, id_name: str, name_name: str) -> DataFrame:
    """Codes of one type with their names, once each, without trailing blanks.
    Every type numbers its codes from one."""
    return (t.code_names.where(F.col("code_type") == code_type)
            .groupBy(F.col("code_id").alias(id_name)).agg(F.min(F.rtrim("name")).alias(name_name)))
