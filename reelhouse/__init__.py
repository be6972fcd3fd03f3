"""reelhouse: film-rental analytics and daily sales ingestion on Spark."""
