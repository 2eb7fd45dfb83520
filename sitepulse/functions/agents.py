"""User-Agent classification as ordered, case-insensitive contains rules.

First matching rule wins. Order matters: Edge announces 'Chrome/' too, and
Android announces 'Linux'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _has(ua: Column, token: str) -> Column:
    return F.lower(ua).contains(token.lower())


def browser(ua: Column) -> Column:
    """Edge, Chrome, Firefox, Safari or Other."""
    return (F.when(_has(ua, "Edg/"), "Edge")
            .when(_has(ua, "Chrome/"), "Chrome")
            .when(_has(ua, "Firefox/"), "Firefox")
            .when(_has(ua, "Safari/"), "Safari")
            .otherwise("Other"))


def operating_system(ua: Column) -> Column:
    """Windows, macOS, Linux (not Android), Android, iOS or Other."""
    return (F.when(_has(ua, "Windows"), "Windows")
            .when(_has(ua, "Macintosh"), "macOS")
            .when(_has(ua, "Linux") & ~_has(ua, "Android"), "Linux")
            .when(_has(ua, "Android"), "Android")
            .when(_has(ua, "iPhone") | _has(ua, "iPad"), "iOS")
            .otherwise("Other"))


def device_type(ua: Column) -> Column:
    """mobile, tablet or desktop."""
    return (F.when(_has(ua, "Mobile") | _has(ua, "Android") | _has(ua, "iPhone"), "mobile")
            .when(_has(ua, "Tablet") | _has(ua, "iPad"), "tablet")
            .otherwise("desktop"))
