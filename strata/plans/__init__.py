"""Reports, jobs and multi-stage flows built from the operators."""
