"""dinerlake: Spark jobs for restaurant ordering data.

Sales, cancellation and dish reports; nested order documents; table, session
and cart views; data-quality checks; set-based application of order, menu and
staff changes; and Structured Streaming jobs that keep the live views current.

Sub-packages:

* ``sources``   -- typed table loading, request decoding, snapshot writing, JSON export
* ``functions`` -- column expressions shared by the operators (time windows, text match, formats)
* ``operators`` -- DataFrame-in, DataFrame-out operators (reports, documents, menu, changes, ...)
* ``plans``     -- multi-step jobs that read a snapshot folder and write results
* ``streaming`` -- Structured Streaming versions of the live views
"""

__all__ = ["schemas", "session"]
