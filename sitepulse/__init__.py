"""sitepulse: visitor and content analytics for one website, as Spark DataFrame jobs.

The library turns four raw feeds of a shop website (session export, browser
event beacons, web server access log and crawler snapshots) plus the loader
run history and alert history into validated tables and into the traffic,
behaviour, conversion, retention, SEO, data-quality and alerting answers a
web-analytics team asks for every day.

Layout:

* ``sources``   -- reading raw tables, expected schemas, warehouse locations.
* ``functions`` -- Column expressions (URL paths, calendar, rates, user agents).
* ``operators`` -- reusable DataFrame operators (row rules and quarantine,
  latest row per key, shares of a total, zero-filled grids).
* ``plans``     -- the named analytics jobs, one function per answer.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
