"""Reports on the page, visitor, view and traffic-source graphs derived from hits."""
