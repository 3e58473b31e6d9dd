"""transcripta: academic records and their upkeep as Spark DataFrame jobs.

The package admits enrollments against credit requirements, rolls activity
scores up into grades, marks passed courses and accrues credits per degree.
Around that flow it offers integrity checks, set-based row changes, generated
keys, schema evolution, JSON extraction, row history, maintained counts and
permission reporting.  Every job is a plain DataFrame plan that Catalyst
optimizes; nothing is collected to the driver.

Layout:

* ``sources``   reading tables under declared schemas and writing results
* ``functions`` column expressions (terms, text comparison, JSON, numbers)
* ``operators`` reusable DataFrame operators (changes, integrity, ids, ...)
* ``plans``     the named jobs, each a function of ``(spark, root)``
* ``streaming`` the same jobs fed by Structured Streaming
"""

__version__ = "0.1.0"
