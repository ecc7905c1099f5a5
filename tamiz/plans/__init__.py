"""Core lazy transformations shared by all jobs: feed cleaning and change resolution."""
