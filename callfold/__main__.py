from callfold.cli import main

raise SystemExit(main())
