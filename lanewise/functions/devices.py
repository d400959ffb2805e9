"""Column expressions for parsing device ids in the format ``TYPE-NUMBER-UNIT``."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _leading_tokens(count: int) -> Column:
    return F.expr(
        f"if(contains(device_id, '-'), substring_index(device_id, '-', {count}), null)"
    )


def site_key() -> Column:
    """Extract the site key, ``TYPE-NUMBER``. Null if the id has no dash."""
    return _leading_tokens(2)


def unit_type() -> Column:
    """Extract ``TYPE``, such as a permanent station or a work zone. Null if the id has no dash."""
    return _leading_tokens(1)


def device_part(index: int) -> Column:
    """Return the token at a zero-based ``index``, or null if the id has too few tokens."""
    # substring_index works on raw bytes, whereas split would decode the string for every row.
    previous_prefix, prefix = (
        f"substring_index(device_id, '-', {count})" for count in (index, index + 1)
    )
    has_token = f"{previous_prefix} != device_id" if index else "true"
    return F.expr(f"if({has_token}, substring_index({prefix}, '-', -1), null)")
