"""Reading and writing the enrolment tables and export files."""
