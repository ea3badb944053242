"""reelhouse: a Spark-native media library catalog and transcode planner.

The package turns scans of a media library (file listings), raw metadata
probes and per-step worker results into DataFrames, and answers two
questions about every file at any scale:

* what each file should become under its library's policy: which video and
  audio track to keep, whether each can be copied or must be re-encoded, how
  the kept tracks are muxed and where the output is published;
* where each video belongs when a library is sorted by orientation and
  resolution.

Planning is pure DataFrame work that Catalyst optimises. Side effects
(listing folders, running the probe and the encoder, moving files) are
confined to ``reelhouse.sources`` and ``reelhouse.jobs`` and run on
executors.
"""

from reelhouse.session import ship_code

ship_code()

__all__ = ["api"]
