"""labtally: business-unit scorecards for a dental lab on Apache Spark.

The library turns shipment, invoice and order-line facts into daily tables per
business unit, sums them into period figures (revenue, bookings, on-time
delivery, quality, turnaround, remake rate) per scorecard tab, judges them
against targets, keeps them current from streams and reconciles them across
sources.  Every step is a DataFrame transformation, so Catalyst plans it and
the work scales with the cluster.

Layout:

* ``labtally.sources``   - declared schemas, readers and table storage.
* ``labtally.functions`` - small column expressions shared by the operators.
* ``labtally.operators`` - DataFrame -> DataFrame building blocks.
* ``labtally.plans``     - runnable jobs, one per published query, each taking
  ``(spark, root)`` where ``root`` is the folder holding the raw tables.
* ``labtally.streaming`` - Structured Streaming jobs that keep tables current.
"""

__version__ = "0.1.0"
