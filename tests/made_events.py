"""Events of one invented pull request, as the feed and as landed lines have them."""

from __future__ import annotations

import json


def user(number: int, **more) -> dict:
    return {"id": number, "login": f"user{number}", "type": "User", "site_admin": False, **more}


def repo(number: int, name: str, owner: int, **more) -> dict:
    return {"id": number, "name": name.split("/")[1], "full_name": name, "owner": user(owner), "private": False,
            "pushed_at": "2023-03-01T00:00:00Z", "default_branch": "main", **more}


def event(number: str, at: str, action: str, **pr) -> dict:
    """An invented event of pull request 900 from a fork, or of the one named in ``pr``."""
    base = repo(10, "acme/app", 3, license={"key": "mit", "name": "MIT License"}, forks=4, size=7)
    pull = {"id": 900, "number": 12, "state": "open", "locked": False, "title": "Fix it", "user": user(1, followers=51),
            "created_at": "2023-03-01T10:00:00Z", "updated_at": at, "additions": 5, "commits": 1,
            "head": {"ref": "fix", "sha": "h1", "repo": repo(20, "one/app", 1, fork=True)},
            "base": {"ref": "main", "sha": "b1", "repo": base}, "author_association": "MEMBER", "merged": False, **pr}
    return {"id": number, "type": "PullRequestEvent", "public": True, "created_at": at, "actor": user(1, followers=51),
            "repo": {"id": 10, "name": "acme/app"}, "payload": {"action": action, "number": 12, "pull_request": pull},
            "org": {"id": 70, "login": "acme", "type": "Organization", "description": "", "is_verified": True, "followers": 16}}


FIRST = {"sha": "c1", "commit": {"message": "Start", "committer": {"date": "2023-03-01T08:00:00Z"}, "comment_count": 1},
         "author": user(1), "committer": user(4), "parents": [], "stats": {"total": 3, "additions": 2, "deletions": 1},
         "files": [{"sha": "f1", "filename": "src/a.py", "status": "added", "additions": 2, "deletions": 1, "changes": 3,
                    "patch": "+é"}]}
SECOND = {"sha": "c2", "commit": {"message": " ", "committer": {"date": "2023-03-01T09:30:00Z"}}, "author": user(1),
          "parents": [{"sha": "c1"}], "files": None}
EVENTS = [
    event("1", "2023-03-01T10:00:00Z", "opened", commits_list=[FIRST], assignees=[user(5), None], body="Why"),
    event("2", "2023-03-01T12:30:00Z", "synchronize", commits_list=[FIRST, SECOND], requested_reviewers=[user(6)],
          assignee=user(7), title="Fix it well"),
    event("2", "2023-03-01T12:30:00Z", "synchronize", commits_list=[FIRST, SECOND], requested_reviewers=[user(6)],
          assignee=user(7), title="Fix it well"),
    event("3", "2023-03-02T10:00:00Z", "closed", state="closed", merged=True, merged_at="2023-03-02T10:00:00Z",
          merged_by=user(3, updated_at="2023-03-02T00:00:00Z", name="Three"), closed_at="2023-03-02T10:00:00Z", locked=True,
          title="Fix it well"),
    {"id": "4", "created_at": "2023-03-02T11:00:00Z", "payload": {"action": "opened"}},
]
LINES = [json.dumps(e, ensure_ascii=i % 2 == 0) for i, e in enumerate(EVENTS)]
BAD = ["", "null", '{"id": 5, "created_at": "2023-03-02T11:00:00Z"}', '{"id": "6", "created_at": "20']
