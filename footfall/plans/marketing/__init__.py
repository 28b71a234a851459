"""Reports on campaigns, audiences and orders."""
