"""Entity resolution and enrichment jobs for the parties in the target table."""
