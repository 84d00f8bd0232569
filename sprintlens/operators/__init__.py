"""DataFrame-to-DataFrame operators that the jobs in ``sprintlens.plans`` compose."""
