"""Replay a log of direct inserts, updates and deletes as a database would: in order, enforcing all constraints.

``edits`` parses the requests and validates their values. ``keys`` determines which ``cells`` each
statement may affect and counts the existing rows for each. ``statement`` validates one statement
against those counts, ``merge`` applies the accepted statements to the tables, and ``job``
orchestrates the replay. ``deliveries`` adds enroll and grade requests to the same sequence, and
``calls`` resolves those that do not need to be ordered with the statements.
"""
