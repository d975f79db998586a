"""API access audits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglantern.functions.requests import is_success
from loglantern.reports.routes import filter_by_route_kind


def unauthorized_admin_access(
    logs: DataFrame, routes: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Summarize admin route requests for each user not listed as an admin in the account directory.

    The logged role is self-reported by the caller, so only the role in `accounts` is trusted.
    """
    access_by_user = (
        filter_by_route_kind(logs, routes, "admin")
        .groupBy("user_name")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(is_success()).alias("served"),
            F.count_distinct("ip_address").alias("addresses"),
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
        )
    )
    roles = accounts.select("user_name", F.col("user_role").alias("directory_role"))
    return roles.join(access_by_user, "user_name", "right").filter(
        ~F.col("directory_role").eqNullSafe("admin")
    )
