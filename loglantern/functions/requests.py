"""Column expressions that parse and classify a request's status, label, path, user agent and referrer."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SUSPICIOUS = "SUSPICIOUS"
NORMAL = "NORMAL"

# HTTP reason phrases for the error codes shown in reports.
ERROR_REASONS = {
    "400": "Bad Request",
    "401": "Unauthorized",
    "403": "Forbidden",
    "404": "Not Found",
    "500": "Internal Server Error",
    "502": "Bad Gateway",
    "503": "Service Unavailable",
}


def is_success() -> Column:
    """Check whether the status code starts with 2."""
    return F.col("status_code").startswith("2")


def is_client_error() -> Column:
    """Check whether the status code starts with 4."""
    return F.col("status_code").startswith("4")


def is_server_error() -> Column:
    """Check whether the status code starts with 5."""
    return F.col("status_code").startswith("5")


def is_error() -> Column:
    """Check whether the status code starts with 4 or 5. Codes are strings, so `4xx` matches and ` 404` does not."""
    return is_client_error() | is_server_error()


def is_auth_failure() -> Column:
    """Check whether the request failed authentication (401) or authorization (403)."""
    return F.col("status_code").isin("401", "403")


def error_reason() -> Column:
    """Return the status code's reason phrase, or null if it is not in `ERROR_REASONS`."""
    reason_map = F.create_map(
        *[F.lit(text) for entry in ERROR_REASONS.items() for text in entry]
    )
    return F.try_element_at(reason_map, F.col("status_code"))


def is_suspicious() -> Column:
    """Check whether the label is 1. Any other label, including null, is treated as normal."""
    return F.col("label").eqNullSafe(1)


def class_name(suspicious: Column) -> Column:
    """Map a suspicious flag to its class display name."""
    return F.when(suspicious, SUSPICIOUS).otherwise(NORMAL)


def request_path() -> Column:
    """Return the endpoint without its query string."""
    return F.substring_index("endpoint", "?", 1)


def path_template() -> Column:
    """Return the request path with every all-digit segment replaced by `{id}`."""
    return F.regexp_replace(request_path(), r"(?<![^/])[0-9]++(?![^/])", "{id}")


def agent_system() -> Column:
    """Extract the operating system from the user agent: the text between the first `; ` and the next `)`."""
    user_agent = F.col("user_agent")
    start = F.instr(user_agent, "; ")
    end = F.position(F.lit(")"), user_agent, start + 2)
    return F.when(
        (start > 0) & (end > 0), user_agent.substr(start + 2, end - start - 2)
    )


def agent_browser() -> Column:
    """Extract the browser from a user agent whose last token has the form `Name/1.2.3`."""
    last_token = F.substring_index("user_agent", " ", -1)
    return F.nullif(
        F.regexp_extract(last_token, r"\A([A-Za-z]+)/[0-9.]+\z", 1), F.lit("")
    )


def referrer_kind(referrer: Column) -> Column:
    """Classify a trimmed, lowercased referrer as a `url`, a plain `tag` or `none`."""
    is_url = referrer.startswith("http://") | referrer.startswith("https://")
    return F.when(is_url, "url").when(~referrer.isin("", "-"), "tag").otherwise("none")


def referrer_source(referrer: Column) -> Column:
    """Return the host (without `www.`) or tag of a trimmed, lowercased referrer, or null if it has neither."""
    kind = referrer_kind(referrer)
    host = F.regexp_extract(referrer, r"://(?:www\.)?([^/:?#]*)", 1)
    return F.when(kind == "url", host).when(kind == "tag", referrer)
