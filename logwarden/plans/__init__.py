"""End-to-end jobs: each reads source tables under a root folder, runs the operators, writes the
lake tables the job owns and returns its result as a DataFrame."""
