"""Trade analytics based on declarations alone: flows, volumes, peer comparisons and audits."""
