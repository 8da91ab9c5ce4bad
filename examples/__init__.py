"""Example jobs that use pixelfold. They are not part of the installed package."""
