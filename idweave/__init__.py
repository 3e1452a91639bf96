"""idweave: exact-match identity resolution on Spark DataFrames.

Source records name a person by several identifiers. Records that share an
identifier belong to one entity, transitively. The package extracts
identifiers by rules, links records into entities with a distributed
connected-components job, sets aside oversized clusters, names every entity
deterministically and folds each batch into dated history so known entities
keep their ids.

Subpackages:

* ``functions``  column expressions (presence rule, string helpers, keys)
* ``sources``    table schemas, text layouts, scans, snapshots, JDBC
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      whole jobs and the named queries over a table folder
* ``streaming``  Structured Streaming versions of the resolution jobs
"""

__version__ = "0.1.0"
