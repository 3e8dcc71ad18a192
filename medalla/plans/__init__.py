"""Domain jobs: staging builds, curated relations, reports, quality and run metadata."""
