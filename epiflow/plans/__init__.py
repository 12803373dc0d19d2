"""Plans: the named jobs, as functions of a session and a tables folder, and the text reports."""
