"""Executor-side file access through Arrow, which does not use Spark's Hadoop configuration."""

import sys

from pyarrow import fs
from pyspark import cloudpickle

from ringload.sources.storage import StoragePath

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Config key for the comma-separated URI schemes that executors may access via Arrow with environment credentials.
SCHEMES_SETTING = "spark.ringload.arrow_schemes"
# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEME_ALIASES = {"s3a": "s3"}


def can_open_with_arrow(*paths: StoragePath) -> bool:
    """Return whether the session allows Arrow to open all the paths. By default only the ``file`` scheme is allowed."""
    allowed_schemes = {
        scheme.strip()
        for scheme in paths[0].spark.conf.get(SCHEMES_SETTING, "file").split(",")
    }
    return {path.scheme for path in paths} <= allowed_schemes


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a percent-encoded URI to an Arrow file system and a path within it."""
    scheme, colon, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        _ARROW_SCHEME_ALIASES.get(scheme, scheme) + colon + rest
    )
