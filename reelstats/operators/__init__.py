"""DataFrame-to-DataFrame operators.

* ``reports``: the published aggregates, genre shares and chart views.
* ``reviews``: review, cast and genre statistics joined with the films.
* ``quality``: validation counts, orphans, duplicates, review quarantine.
* ``approx``: HLL distinct counts, quantile summaries, heavy reviewers.
* ``segmentation``: standardised measures and k-means segments.
* ``prediction``: genre lists, director ranks, the split and the ridge model.
* ``dump_reports``: the aggregates computed from the text dump.
"""
