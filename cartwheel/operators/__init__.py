"""DataFrame-to-DataFrame jobs: cleaning, segments, marts, checks, reports,
marketing, approximations and models."""
