"""Runnable jobs: each reads the raw tables under a source directory, runs
one operator chain and, where the job is a table build, writes its output
under the session's tables root (see :mod:`cartwheel.sources.sinks`)."""
