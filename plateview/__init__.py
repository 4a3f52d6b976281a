"""plateview: restaurant health-inspection analytics on Spark.

Raw inspection rows (one per restaurant, visit and cited violation) are cleaned,
folded into one current profile per restaurant with its full violation history,
and served as result lists, map layers and detail reports. Every step is a
DataFrame or Column function built from Spark's own operators, so the same code
runs on a laptop session and on a cluster.

Sub-packages:

* ``functions`` - Column -> Column helpers (text rules, dates, labels).
* ``sources`` - readers and writers (CSV feed, stored tables, document store,
  neighbourhood lookup, JSON export).
* ``operators`` - DataFrame -> DataFrame operators (cleaning, profile folding,
  ranking, search, geography, bulk request answering, validation).
* ``plans`` - end-to-end jobs over a folder of tables, the profile store and
  table maintenance (upsert, partitioned layout).
* ``streaming`` - keeping profiles current from a stream of rows.
"""

__version__ = "0.1.0"
