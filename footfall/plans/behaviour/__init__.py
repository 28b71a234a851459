"""Reports on visitor behaviour over time: visits, paths, funnels and bursts.

All of them sort each visitor's views, and a single shared cookie can cause heavy skew. Views are
therefore partitioned into time slots first, so no window spans all of a visitor's views.
"""
