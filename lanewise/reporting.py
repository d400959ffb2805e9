"""Logging for job metrics that are not part of the output data, such as dropped row counts."""

import logging
import sys

logger = logging.getLogger(__name__)
logger.setLevel(logging.INFO)


def report(message: str) -> None:
    """Log ``message``, or print it to stderr if the application has not configured logging."""
    if logger.hasHandlers():
        logger.info(message)
    else:
        print(message, file=sys.stderr)
